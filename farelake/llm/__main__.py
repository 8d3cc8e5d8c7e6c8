"""Apply one corpus operator to a folder of tables and write its result as Parquet."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from farelake.llm import queries
from farelake.session import build_session
from farelake.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs = {
        name: job
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if job.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = ArgumentParser(
        prog="python -m farelake.llm",
        description=__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in jobs.items()),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "folder", help="folder that holds each table as <table>.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        jobs[args.job](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
