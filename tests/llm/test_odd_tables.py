"""Test every operator on empty input, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql.functions import col, concat, isnotnull, lit, when

from farelake.llm.decontamination import find_contamination
from farelake.llm.licenses import scan_licenses
from farelake.llm.piece_sampling import SamplingConfig, sample_segmentations
from farelake.llm.pieces import PieceVocabulary
from farelake.llm.repetition import judge_repetition
from farelake.llm.secret_scan import find_secrets
from farelake.llm.simhash import near_duplicate_groups
from farelake.llm.style_tree import extract_main_text
from farelake.llm.token_counts import count_tokens
from farelake.llm.url_filter import build_lexicon, classify_urls
from farelake.sources import scratch
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    benchmark,
    documents,
    collect_sorted,
    random_text,
)


def contamination(rows):
    return find_contamination(rows, benchmark(rows.sparkSession, [random_text(1, 20)]))


# Each operator is keyed by one of its output columns.
COLUMN_ADDING_OPERATORS = {
    "n_tokens": lambda rows: count_tokens(rows, PieceVocabulary()),
    "kept": judge_repetition,
    "verdict": lambda rows: classify_urls(rows, build_lexicon(rows)),
    "secrets": find_secrets,
    "n_hit": contamination,
    "licenses": scan_licenses,
    "n_chars": extract_main_text,
}
OPERATORS = {
    **COLUMN_ADDING_OPERATORS,
    "fingerprint": near_duplicate_groups,
    "piece_ids": lambda rows: sample_segmentations(
        rows, PieceVocabulary(), SamplingConfig(samples=1)
    ),
}


def table(spark, texts, ids=None):
    """Build a DataFrame that both document and page operators accept as input."""
    url = when(isnotnull("text"), "http://a.test/")
    return documents(spark, texts, ids).withColumns({"url": url, "html": col("text")})


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_no_rows(spark, result):
    output_df = OPERATORS[result](table(spark, []))
    assert result in output_df.columns and collect_sorted(output_df) == []


@pytest.mark.parametrize("result", OPERATORS)
def test_handles_nulls_duplicates_and_column_name_collisions(spark, result):
    extra_columns = dict.fromkeys([*COLLIDING_COLUMN_NAMES, "dotted.name"], "mine")
    df = table(
        spark, [random_text(1, 30), random_text(1, 30), None, None], [1, 1, 2, None]
    ).drop(result)
    df = df.withColumns(
        {name: lit("mine") for name in [*extra_columns, result.upper()]}
    )
    first, duplicate, *null_rows = collect_sorted(OPERATORS[result](df))
    assert first == duplicate and result.upper() not in first
    assert [row["doc_id"] for row in null_rows] == [2, None]
    assert all(row[result] not in (None, "mine") for row in (first, *null_rows))
    assert (
        result not in COLUMN_ADDING_OPERATORS or extra_columns.items() <= first.items()
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_handles_invalid_utf8(spark, result):
    # Deliberately invalid UTF-8: a Latin-1 byte, a lone surrogate and a truncated character.
    invalid_utf8 = lit(b" caf\xe9 \xed\xa0\x80 \xe2\x82").cast("string")
    df = table(spark, [random_text(1, 30), ""])
    df = df.withColumns(
        {name: concat(name, invalid_utf8) for name in ("text", "url", "html")}
    )
    output_rows = collect_sorted(OPERATORS[result](df).select("doc_id", result))
    assert [row[result] is not None for row in output_rows] == [True, True]


@pytest.mark.parametrize("operator", [contamination, scan_licenses])
def test_native_operators_run_no_python_on_executors(
    spark, operator, monkeypatch, capsys
):
    original_write = scratch.write_parquet

    def explain_and_write(rows, path):
        rows.explain()
        original_write(rows, path)

    monkeypatch.setattr(scratch, "write_parquet", explain_and_write)
    operator(documents(spark, [random_text(1, 30)])).explain()
    plans = capsys.readouterr().out
    assert not any(
        node in plans for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
