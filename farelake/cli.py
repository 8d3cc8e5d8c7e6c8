"""Load, check, publish and look after a lake of ride data. A failed job exits with an error."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from farelake import defaults
from farelake.bronze import bulk
from farelake.bronze.watermarks import WatermarkControl
from farelake.functions.times import utc_now
from farelake.gold.build import DRIVER_DAILY, FACT_TABLE, LOCATION_DAILY, get_gold_table
from farelake.gold.maintained import refresh_facts, refresh_marts, refresh_star
from farelake.governance.catalog import catalog
from farelake.monitoring.alerts import outbox, route_raised_alerts
from farelake.monitoring.audit import audit_log
from farelake.monitoring.reports import run_trace
from farelake.plans.daily import DailyRun
from farelake.plans.replay import replay_bronze
from farelake.quality.checks import score_json
from farelake.quality.gate import GateMode
from farelake.quality.lake_gate import gate_tables
from farelake.quality.replay import replay_quarantine
from farelake.quality.suites import silver_rules, single_trip_rules
from farelake.session import build_session
from farelake.silver.deletes import apply_deletes
from farelake.silver.entities import ENTITIES, REVISED_ENTITIES, TRIPS
from farelake.silver.tables import SilverTable, stored
from farelake.sources.jdbc import Database
from farelake.sources.lake import Lake
from farelake.sources.readers import FolderSource, Source
from farelake.sources.sample import generate_sample_tables
from farelake.sources.scratch import scratch_scope
from farelake.sources.table import Table
from farelake.streaming.jobs import bronze_to_gold, upsert_silver
from farelake.streaming.sources import read_file_stream
from farelake.versioning import maintenance
from farelake.versioning import history as versions
from farelake.versioning.rollback import roll_back

Command = Callable[[SparkSession, Namespace], DataFrame | None]

MEGABYTE = 1024 * 1024

CLEANSING_RULES = {"standard": ENTITIES, "revised": REVISED_ENTITIES}

# The packages that have a module of ready-made queries.
QUERY_PACKAGES = (
    "plans",
    "bronze",
    "silver",
    "quality",
    "gold",
    "reporting",
    "models",
    "monitoring",
    "governance",
    "versioning",
)


def sample(spark: SparkSession, args: Namespace) -> None:
    """Write made-up extracts of the five source tables to a new folder."""
    for name, rows in generate_sample_tables(spark, args.trips, args.run_date).items():
        rows.write.parquet(f"{args.folder}/{name}.parquet")


def daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take new source rows through Bronze, Silver, the gate and Gold; a known run id resumes."""
    lake = _lake(spark, args)
    control = WatermarkControl(lake)
    if not control.table.exists():
        control.start()
    run = DailyRun(
        lake,
        _get_source(spark, args),
        _resolve_run_id(args),
        args.run_date,
        trigger=args.trigger,
        threshold=args.threshold,
        gate_mode=args.gate,
        entities=CLEANSING_RULES[args.rules],
        with_star=args.star,
    )
    stages = run.execute().orderBy("start_time", "target")
    print(score_json(stages.filter("overall_score IS NOT NULL").first().overall_score))
    return stages.select(
        "attempt", "stage", "target", "run_status", "row_count", "overall_score"
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Land one table's changes of past days in Bronze; the next daily run takes them further."""
    lake = _lake(spark, args)
    source = _get_source(spark, args)
    landed = bulk.backfill(lake, source, args.table, args.first, args.last)
    print(f"Landed {landed} rows of {args.table}")


def star(spark: SparkSession, args: Namespace) -> None:
    """Bring the fact table and its dimensions up to date with Silver, for reporting tools."""
    for name, counts in refresh_star(
        _lake(spark, args), _resolve_run_id(args), args.run_date
    ).items():
        print(f"Wrote {counts.inserted} rows to {name}")


def gate(spark: SparkSession, args: Namespace) -> None:
    """Check all Silver tables and the daily volumes, and print each table's score as JSON."""
    lake = _lake(spark, args)
    rules = silver_rules(
        stored(lake), datetime.combine(args.run_date, defaults.LOAD_TIME)
    )
    for report in gate_tables(lake, rules, _resolve_run_id(args), args.threshold):
        print(score_json(report.overall_score, checked_table=report.table))


def deletes(spark: SparkSession, args: Namespace) -> None:
    """Take the trips that the source's trip_changes delete out of Silver and Gold."""
    lake = _lake(spark, args)
    run_id = _resolve_run_id(args)
    counts = apply_deletes(lake, _get_source(spark, args).read("trip_changes"), run_id)
    refresh_marts(lake, run_id)
    if get_gold_table(lake, FACT_TABLE).exists():
        refresh_facts(lake, run_id, args.run_date)
    print(f"Deleted {counts.deleted} trips and brought back {counts.inserted}")


def onboard(spark: SparkSession, args: Namespace) -> None:
    """Have every later daily run also land a further table, by one of its time columns."""
    WatermarkControl(_lake(spark, args)).add_source(args.table, args.column)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver and the marts from Bronze alone, after a change of the cleansing rules."""
    run_id = args.run_id or f"rebuild-{args.run_date}"
    replay_bronze(_lake(spark, args), run_id, CLEANSING_RULES[args.rules])


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Undo a run in every table that it changed. Load its rows again under a new run id."""
    for name in roll_back(_lake(spark, args), args.run_id):
        print(f"Restored {name}")


def chain(spark: SparkSession, args: Namespace) -> None:
    """Stream arriving trips and payments through Bronze, the gate and Silver into the marts."""
    trips, payments = (
        read_file_stream(spark, getattr(args, name), name, args.files_per_batch)
        for name in ("trips", "payments")
    )
    bronze_to_gold(
        trips, payments, _lake(spark, args), interval=args.interval
    ).awaitTermination()


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resolve the trips that a run quarantined by the source's trip_corrections."""
    lake = _lake(spark, args)
    rules = single_trip_rules(
        stored(lake), datetime.combine(args.run_date, defaults.LOAD_TIME)
    )
    corrections = _get_source(spark, args).read("trip_corrections")
    outcomes = replay_quarantine(
        SilverTable(lake, TRIPS), corrections, rules, _resolve_run_id(args)
    )
    return outcomes.groupBy("outcome").count()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Upsert arriving files into Silver; trips also keep the daily marts current."""
    marts = [DRIVER_DAILY, LOCATION_DAILY] if args.table == TRIPS.name else []
    arrivals = read_file_stream(spark, args.inbox, args.table, args.files_per_batch)
    query = upsert_silver(
        arrivals, _lake(spark, args), ENTITIES[args.table], marts, args.interval
    )
    query.awaitTermination()


def alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Route the alerts that runs have raised to the outbox, and list it newest first."""
    lake = _lake(spark, args)
    route_raised_alerts(lake)
    routed = outbox(lake).read().orderBy("received_at", ascending=False)
    return routed.select(
        "received_at", "run_id", "subject", "page_on_call", "quality_score"
    )


def trace(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every landing, job and quality rule of a run in the order in which they happened."""
    lake = _lake(spark, args)
    logs = (
        audit_log(lake, f"{kind}_audit").read() for kind in ("run", "job", "quality")
    )
    steps = run_trace(
        *(log.filter(log.run_id == _resolve_run_id(args)) for log in logs)
    ).orderBy("step_no")
    return steps.select("event_time", "step_name", "target", "outcome", "records")


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Compact every table, cluster the trips, expire old versions and print the unused folders."""
    lake = _lake(spark, args)
    retention = timedelta(hours=args.retention_hours)
    size = args.file_megabytes * MEGABYTE
    clustering = {TRIPS.table_name: args.cluster_trips_by}
    for folder in maintenance.maintain_lake(lake, size, retention, clustering):
        print(folder)


def clone(spark: SparkSession, args: Namespace) -> None:
    """Make a sandbox of a table that shares its files, or with --deep an independent copy."""
    make = versions.deep_clone if args.deep else versions.shallow_clone
    print(
        f"Cloned {make(_resolve_table(spark, args), args.folder).snapshot().row_count} rows"
    )


def tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the lake's tables with their size and classification."""
    return catalog(_lake(spark, args))


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the versions of a table."""
    return versions.history(_resolve_table(spark, args))


def restore(spark: SparkSession, args: Namespace) -> None:
    """Roll a table back to an earlier version, by committing it again."""
    restored = versions.restore(_resolve_table(spark, args), args.version)
    print(f"Version {restored.number} of {args.table} now holds version {args.version}")


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query over the lake's tables."""
    for name, table in _lake(spark, args).tables_by_sql_name().items():
        table.register(name)
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a ready-made query over a folder of extracts; its --help lists them all."""
    result = _discover_queries()[args.name](spark, args.folder)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    args = _parser().parse_args(arguments)
    spark = build_session(args.master)
    with scratch_scope(spark):
        result = args.command(spark, args)
        if result is not None:
            result.show(args.show, truncate=False)


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    database = Database(spark, args.control_database) if args.control_database else None
    return Lake(spark, args.lake, database, args.catalog_schema)


def _get_source(spark: SparkSession, args: Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        return Database(spark, args.source, connections=args.connections)
    return FolderSource(spark, args.source)


def _resolve_run_id(args: Namespace) -> str:
    return args.run_id or f"daily-{args.run_date}"


def _resolve_table(spark: SparkSession, args: Namespace) -> Table:
    known = _lake(spark, args).tables_by_sql_name()
    if args.table not in known:
        raise SystemExit(
            f"The lake has no table {args.table}; it has: {', '.join(known)}"
        )
    return known[args.table]


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = (
        import_module(f"farelake.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _parser() -> ArgumentParser:
    lake = ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="folder that holds all tables")
    lake.add_argument(
        "--control-database", help="JDBC URL for the audit logs; default: the lake"
    )
    lake.add_argument(
        "--catalog-schema", help="schema for lasting views, such as rides_{layer}"
    )
    source = ArgumentParser(add_help=False)
    source.add_argument(
        "--source", required=True, help="folder of Parquet extracts, or JDBC URL"
    )
    source.add_argument(
        "--connections", type=int, default=Database.connections, help="per table"
    )
    rules = ArgumentParser(add_help=False)
    rules.add_argument("--rules", choices=CLEANSING_RULES, default="standard")
    streaming = ArgumentParser(add_help=False)
    streaming.add_argument(
        "--interval", help="such as '1 minute'; default: catch up and stop"
    )
    streaming.add_argument("--files-per-batch", type=int)
    day = ArgumentParser(add_help=False)
    day.add_argument("--run-date", type=date.fromisoformat, default=utc_now().date())
    run = ArgumentParser(add_help=False, parents=[day])
    run.add_argument("--run-id", help="default: daily-<run date>")

    parser = ArgumentParser(prog="farelake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; default: the one given to spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=100, help="rows of the result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        text = command.__doc__
        options = commands.add_parser(
            command.__name__, parents=shared, help=text, description=text
        )
        options.set_defaults(command=command)
        return options

    options = add(sample, day)
    options.add_argument("folder")
    options.add_argument("--trips", type=int, default=10_000)

    options = add(daily, lake, source, run, rules)
    options.add_argument(
        "--star", action="store_true", help="also refresh the star schema"
    )
    options.add_argument(
        "--trigger", default="Manual", help="how the run was started, for the log"
    )
    options.add_argument("--threshold", type=int, default=defaults.QUALITY_THRESHOLD)
    options.add_argument(
        "--gate", type=GateMode, choices=list(GateMode), default=GateMode.ALERT
    )

    options = add(backfill, lake, source)
    options.add_argument("table", choices=ENTITIES)
    options.add_argument("first", type=date.fromisoformat)
    options.add_argument("last", type=date.fromisoformat)

    add(star, lake, run)
    add(gate, lake, run).add_argument(
        "--threshold", type=int, default=defaults.QUALITY_THRESHOLD
    )
    add(replay, lake, source, run)
    add(deletes, lake, source, run)
    add(rebuild, lake, run, rules)
    add(rollback, lake).add_argument("run_id")

    options = add(onboard, lake)
    options.add_argument("table")
    options.add_argument(
        "column", help="time column that tells when a row last changed"
    )

    options = add(chain, lake, streaming)
    options.add_argument("trips", help="folder in which files of trips arrive")
    options.add_argument("payments", help="folder in which files of payments arrive")

    options = add(stream, lake, streaming)
    options.add_argument("table", choices=ENTITIES)
    options.add_argument("inbox", help="folder in which Parquet files arrive")

    options = add(maintain, lake)
    hours = maintenance.RETENTION // timedelta(hours=1)
    options.add_argument("--retention-hours", type=int, default=hours)
    megabytes = maintenance.TARGET_FILE_BYTES // MEGABYTE
    options.add_argument("--file-megabytes", type=int, default=megabytes)
    columns = maintenance.NIGHTLY_CLUSTERING[TRIPS.table_name]
    options.add_argument(
        "--cluster-trips-by", nargs="*", default=columns, metavar="COLUMN"
    )

    options = add(clone, lake)
    options.add_argument("table")
    options.add_argument("folder", help="new folder for the clone")
    options.add_argument("--deep", action="store_true")

    add(alerts, lake)
    add(trace, lake, run)
    add(tables, lake)
    add(history, lake).add_argument("table")

    options = add(restore, lake)
    options.add_argument("table")
    options.add_argument("version", type=int)

    add(sql, lake).add_argument("statement")

    options, known = add(query), _discover_queries()
    options.formatter_class = RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in known.items()
    )
    options.add_argument("name", choices=known, metavar="name")
    options.add_argument("folder", help="folder of Parquet extracts")
    options.add_argument(
        "--output", help="new folder for the result; default: print it"
    )
    return parser
