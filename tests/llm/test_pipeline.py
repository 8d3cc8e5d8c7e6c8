"""Test the pipeline on documents with injected data quality issues. The credential is fake."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

import corpus_pipeline
from farelake.llm.__main__ import main
from farelake.sources.scratch import materialize
from tests.compare import column, values
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, benchmark, documents, random_text

BENCHMARK_ITEM = random_text(99, 30)
TEXTS = [
    random_text(0, 3000),
    random_text(0, 3000),
    random_text(0, 3000).upper() + " edited",
    "buy now " * 50,
    None,
    "",
    f"{random_text(6, 100)} {BENCHMARK_ITEM}",
    f"{random_text(7, 100)} password = hunter22",
    f"{random_text(8, 100_000)} {BENCHMARK_ITEM}",
]


@pytest.fixture
def folder(spark, tmp_path):
    pq.write_table(documents(spark, TEXTS).toArrow(), tmp_path / "documents.parquet")
    pq.write_table(
        benchmark(spark, [BENCHMARK_ITEM]).toArrow(), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def fail_first_attempt(df):
    """Make every task that reads the DataFrame fail its first attempt after yielding its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_pipeline_tokenizes_clean_documents_with_secrets_redacted(
    spark, folder, vocabulary
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("*"))
    samples = values(corpus_pipeline.run(spark, folder), "doc_id", "piece_ids")
    assert len(set(checkpoint_dir.glob("*")) - dirs_before) == 1
    assert {(doc_id, vocabulary.model.decode(ids)) for doc_id, ids in samples} == {
        (0, TEXTS[0]),
        (7, TEXTS[7].replace("hunter22", "[REDACTED]")),
        (8, TEXTS[8]),
    }


def test_stages_clean_rows_and_preserve_schema_with_edge_cases_and_task_retries(
    spark, folder
):
    df = documents(
        spark, [*TEXTS, TEXTS[7], random_text(9, 50)], [*range(len(TEXTS)), 7, None]
    )
    extra_columns = [
        *COLLIDING_COLUMN_NAMES,
        "kept",
        "n_words",
        "fingerprint",
        "contaminated",
        "redacted",
        "seed",
    ]
    df = materialize(df.withColumns({name: lit("mine") for name in extra_columns}))
    schema, ids_by_stage = df.dtypes, []
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        df = materialize(stage(spark, fail_first_attempt(df), folder))
        assert df.dtypes == schema
        ids_by_stage.append(column(df, "doc_id"))
    assert ids_by_stage == [
        [0, 1, 2, 6, 7, 7, 8, None],
        [0, 6, 7, 8, None],
        *[[0, 7, 8, None]] * 2,
    ]
    assert set(values(df, *extra_columns)) == {("mine",) * len(extra_columns)}
    assert df.filter("n_chars != length(text) OR text LIKE '%hunter22%'").isEmpty()
    assert set(column(encode(spark, fail_first_attempt(df), folder), "doc_id")) == {
        0,
        7,
        8,
        None,
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, folder, stage):
    assert values(stage(spark, documents(spark, []), folder)) == []


def test_cli_runs_operator(spark, folder):
    main(["secret_spans", folder, f"{folder}/found"])
    assert column(
        spark.read.parquet(f"{folder}/found").filter("n_assign = 1"), "doc_id"
    ) == [7]
