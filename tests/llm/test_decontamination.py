"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random
import re

import pytest
from pyspark.sql.functions import col, split, xxhash64

from farelake.llm import queries
from farelake.llm.decontamination import drop_contaminated, find_contamination, winnow
from farelake.llm.sieve import bloom_prefilter
from farelake.llm.sql import BENCHMARK_OVERLAP
from tests.compare import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    run_corpus_sql,
    documents,
    collect_sorted,
    random_text,
)


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_overlap(text, items):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        size = min(len(item_words), 13)
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids)


def test_benchmark_overlap_matches_reference_sql(spark, source_dir):
    expected = run_corpus_sql(BENCHMARK_OVERLAP, source_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, source_dir), expected)


@pytest.mark.usefixtures("both_plans")
def test_overlap_matches_brute_force_for_all_ngram_lengths(spark):
    rng = random.Random(2)
    # A small vocabulary produces frequent hash ties within windows and many near matches.
    items = [
        random_text(size, size, 3 if size > 6 else 90)
        for size in (*range(1, 16), 30, 30)
    ]
    items += ["la " * 20, *EDGE_CASE_TEXTS]

    def make_contaminated_passage():
        item_words = (rng.choice(items) or "").split(" ")
        excerpt = ", ".join(
            item_words[rng.randrange(2) : len(item_words) - rng.randrange(2)]
        )
        return f"{random_text(rng.random(), rng.randrange(9), 3)} {rng.choice([excerpt, excerpt.upper()])}"

    texts = EDGE_CASE_TEXTS + [
        " ".join(make_contaminated_passage() for _ in range(n % 4)) for n in range(200)
    ]
    for row in collect_sorted(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    ):
        hit_positions = [
            n for span in row["hit_spans"] for n in range(span["start"], span["end"])
        ]
        assert (row["n_words"], hit_positions, row["item_ids"]) == reference_overlap(
            row["text"], items
        )
        assert row["n_hit"] == len(hit_positions)
        assert row["contaminated"] == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= row["n_words"]
        )


def test_five_percent_threshold_applies_per_row_regardless_of_id(spark):
    item = random_text(1, 13)
    at_threshold, below_threshold = (
        f"{random_text(2, filler_size)} {item}" for filler_size in (247, 248)
    )
    corpus_df = documents(
        spark, [at_threshold, below_threshold] * 3, [1, 1, 1, 1, None, None]
    )
    clean_df = drop_contaminated(corpus_df, benchmark(spark, [item], [None]))
    assert values(clean_df, "doc_id", "text") == [
        (1, below_threshold),
        (1, below_threshold),
        (None, below_threshold),
    ]


def test_finds_ngram_at_end_of_long_text(spark):
    corpus_df = documents(spark, [f"{random_text(2, 300_000)} {random_text(1, 13)}"])
    (row,) = collect_sorted(
        find_contamination(corpus_df, benchmark(spark, [random_text(1, 40)])).drop(
            "text"
        )
    )
    assert (row["hit_spans"], row["contaminated"]) == (
        [{"start": 300_000, "end": 300_013}],
        False,
    )


@pytest.mark.parametrize("length", [3, 13])
def test_finds_ngram_exactly_once_near_chunk_boundary(spark, length):
    item = random_text(1, length)
    starts = range(1008, 1040)
    corpus_df = documents(
        spark, [f"{random_text(2, n)} {item} {random_text(3, n % 3)}" for n in starts]
    )
    rows = collect_sorted(find_contamination(corpus_df, benchmark(spark, [item])))
    expected = [[{"start": start, "end": start + length}] for start in starts]
    assert [row["hit_spans"] for row in rows] == expected


@pytest.mark.usefixtures("large_table_plans")
def test_result_join_does_not_shuffle_text(spark, source_dir, capsys):
    corpus_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    result_df = find_contamination(corpus_df, benchmark(spark, [random_text(1, 13)]))
    result_df.select("doc_id", "n_words", "contaminated").explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not re.search(r"\b(text|row)#", "".join(exchange_inputs))


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).withColumn("hash", xxhash64("id"))
    filtered_df = bloom_prefilter(df, df.filter("id < 100000"), "hash")
    counts = dict(values(filtered_df.groupBy(col("id") < 100_000).count()))
    assert counts[True] == 100_000 and counts[False] < 300


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, [random_text(1, 30)]), benchmark(spark, [])
    )
    assert values(result_df, "n_words", "n_hit", "contaminated") == [(30, 0, False)]


def test_winnowing_selects_a_quarter_of_hashes_with_bounded_gaps(spark):
    words_df = documents(spark, [random_text(1, 4000)]).select(
        split("text", " ").alias("words")
    )
    positions = [position for (position,) in values(winnow(words_df, [13]), "position")]
    assert len(positions) == pytest.approx(1000, rel=0.1)
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= 7
    )
