"""Test suffix-array repetition detection against brute-force n-gram counting."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.repetition import judge_repetition, build_suffix_array
from farelake.llm.sql import REPETITION_BASE_MEASURES
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    collect_sorted,
    random_text,
)


def find_repeated_positions(words, size):
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    return {
        n + k
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(size)
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_sorts_suffixes_and_computes_lcp(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, [*suffixes[1:], []])
    ]


def test_base_metrics_match_reference_sql(spark, source_dir):
    expected = run_corpus_sql(REPETITION_BASE_MEASURES, source_dir)
    result_df = queries.repetition_quality(spark, source_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_spans_and_longest_repeats_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        random_text(seed, rng.randrange(70), rng.choice([1, 2, 3, 12]))
        for seed in range(150)
    ]
    for row in collect_sorted(
        judge_repetition(documents(spark, EDGE_CASE_TEXTS + texts + texts[:9]))
    ):
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        repeated_positions, spans = (
            find_repeated_positions(words, 5),
            row["repeat_spans"],
        )
        longest_repeat = next(
            size for size in range(99) if not find_repeated_positions(words, size + 1)
        )
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert row["n_repeat_words"] == len(find_repeated_positions(words, 8))
        assert row["longest_repeat"] == longest_repeat
        assert [
            n for span in spans for n in range(span["start"], span["end"])
        ] == sorted(repeated_positions)
        assert all(
            previous["end"] < current["start"]
            for previous, current in zip(spans, spans[1:])
        )
        covered_fraction = sum(len(words[pos]) for pos in repeated_positions) / max(
            row["word_chars"], 1
        )
        assert row["covered_fraction"] == pytest.approx(covered_fraction)


def test_rejects_documents_just_past_each_threshold(spark):
    def repeat_passage(size, gap_size):
        return (
            f"{random_text(1, size)} {random_text(2, gap_size)} {random_text(1, size)}"
        )

    repetitive_text = " ".join(
        f"{random_text(1, 6)} {random_text(i + 2, 4)}" for i in range(20)
    )
    expected = {
        random_text(1, 19): (True, False),
        random_text(1, 20): (False, True),
        repeat_passage(15, 70): (False, True),
        repeat_passage(15, 69): (True, False),
        repeat_passage(64, 2000): (False, True),
        repeat_passage(65, 2000): (False, False),
        repetitive_text: (False, False),
    }
    rows = collect_sorted(judge_repetition(documents(spark, list(expected))))
    assert [(row["base_failed"], row["kept"]) for row in rows] == list(
        expected.values()
    )


def test_counts_duplicate_lines_and_symbols(spark):
    (row,) = collect_sorted(
        judge_repetition(documents(spark, ["a #\n \n \na #\na #\r\n<é>\na #"]))
    )
    assert (row["n_dup_lines"], row["n_symbols"]) == (2, 6)


def test_indexes_long_texts_without_truncation(spark):
    texts = [
        "spam " * 500_000,
        f"{random_text(1, 70)} {random_text(2, 500_000)} {random_text(1, 70)}",
    ]
    rows = collect_sorted(judge_repetition(documents(spark, texts)).drop("text"))
    actual = [(row["longest_repeat"], row["n_repeat_words"]) for row in rows]
    assert actual == [(499_999, 500_000), (70, 140)]
