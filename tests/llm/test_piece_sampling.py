"""Test segmentation sampling against the exact distribution, and decoding against SentencePiece."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from farelake.llm import queries
from farelake.llm.piece_sampling import (
    SamplingConfig,
    decode_pieces,
    sample_segmentations,
)
from farelake.sources.readers import records_to_dataframe
from tests.compare import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    collect_sorted,
    random_text,
)
from tests.llm.models import small_vocabulary

SCORES = {
    "▁": -1.5,
    "a": -1.0,
    "b": -1.2,
    "▁a": -2.1,
    "ab": -2.9,
    "▁ab": -3.3,
    "▁b": -3.0,
}
TEXT, DRAWS = "ab b", 20_000


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return small_vocabulary(
        tmp_path_factory.mktemp("small") / "small.model", SCORES, False
    )


@pytest.fixture(scope="module")
def exact(small):
    """Map every segmentation of ``TEXT`` to its exact probability."""

    def segment(suffix):
        prefixes = [piece for piece in SCORES if suffix.startswith(piece)]
        return (
            [[p, *tail] for p in prefixes for tail in segment(suffix[len(p) :])]
            if suffix
            else [[]]
        )

    weights = {
        tuple(small.model.piece_to_id(pieces)): math.exp(sum(map(SCORES.get, pieces)))
        for pieces in segment(small.model.normalize(TEXT))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.fixture(scope="module")
def draws(spark, small):
    corpus_df = spark.range(DRAWS).select(
        col("id").alias("doc_id"), lit(TEXT).alias("text")
    )
    return group_by_document(
        sample_segmentations(corpus_df, small, SamplingConfig(samples=3, alpha=1))
    )


def group_by_document(samples_df):
    grouped = defaultdict(list)
    for row in sorted(collect_sorted(samples_df), key=lambda row: row["sample_rank"]):
        grouped[row["doc_id"]].append({**row, "piece_ids": tuple(row["piece_ids"])})
    return grouped


def test_distribution_matches_sequential_sampling_without_replacement(exact, draws):
    observed = Counter(
        tuple(row["piece_ids"] for row in rows) for rows in draws.values()
    )
    expected = {}
    for order in permutations(exact, 3):
        p1, p2, p3 = map(exact.get, order)
        expected[order] = DRAWS * p1 * p2 / (1 - p1) * p3 / (1 - p1 - p2)
    assert set(observed) <= set(expected)
    chi_square = sum(
        (observed[order] - count) ** 2 / count for order, count in expected.items()
    )
    assert chi_square < len(expected) + 4 * math.sqrt(2 * len(expected))


def test_inclusion_probabilities_give_unbiased_estimates(exact, draws):
    estimates = Counter()
    for row in (row for rows in draws.values() for row in rows):
        assert math.isclose(
            math.exp(row["log_probability"]), exact[row["piece_ids"]], rel_tol=1e-5
        )
        estimates[row["piece_ids"]] += math.exp(
            row["log_probability"] - row["log_inclusion"]
        )
    means = {ids: total / DRAWS for ids, total in estimates.items()}
    assert means == pytest.approx(exact, rel=0.06)


def test_excess_sample_size_returns_each_segmentation_once_with_probability_one(
    spark, small, exact
):
    samples_df = sample_segmentations(
        documents(spark, [TEXT, "x中"]), small, SamplingConfig(samples=50)
    )
    in_vocab_rows, out_of_vocab_rows = group_by_document(samples_df).values()
    assert sorted(row["piece_ids"] for row in in_vocab_rows) == sorted(exact)
    assert {row["log_inclusion"] for row in in_vocab_rows} == {0}
    assert [
        (list(row["piece_ids"]), row["round_trips"]) for row in out_of_vocab_rows
    ] == [(small.model.encode("x中"), False)]


def test_every_document_has_distinct_samples_that_round_trip(
    spark, source_dir, vocabulary
):
    texts = dict(
        values(run_corpus_sql("SELECT doc_id, text FROM documents", source_dir))
    )
    samples_by_doc = group_by_document(queries.sampled_segmentations(spark, source_dir))
    assert samples_by_doc.keys() == texts.keys()
    for doc_id, rows in samples_by_doc.items():
        assert len({row["piece_ids"] for row in rows}) == SamplingConfig.samples
        assert all(row["round_trips"] for row in rows)
        assert {vocabulary.model.decode(list(row["piece_ids"])) for row in rows} == {
            texts[doc_id]
        }


def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 30_000,
        " " * 5000,
        "<s> <0x41>",
        random_text(1, 500_000),
    ]
    samples_df = sample_segmentations(documents(spark, texts), vocabulary)
    decoded_df = samples_df.select(
        "doc_id", decode_pieces(col("piece_ids"), vocabulary), "round_trips"
    )
    assert set(values(decoded_df)) == {
        (doc_id, text or "", True) for doc_id, text in enumerate(texts)
    }


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(spark, vocabulary):
    corpus_df = documents(
        spark, [random_text(1, 25), random_text(1, 25), random_text(2, 800)]
    )
    batch_df = sample_segmentations(corpus_df.coalesce(1), vocabulary)
    single_doc_df = sample_segmentations(corpus_df.filter("doc_id = 1"), vocabulary)
    assert_same_rows(single_doc_df, batch_df.filter("doc_id = 1"))
    reseeded_df = sample_segmentations(corpus_df, vocabulary, SamplingConfig(seed=1))
    assert batch_df.union(reseeded_df).select("piece_ids").distinct().count() == 12


def test_decoding_matches_sentencepiece_for_arbitrary_ids(spark, vocabulary):
    rng, model = random.Random(5), vocabulary.model
    candidate_ids = [0, *model.piece_to_id(["▁", "<0x20>", "<0x0A>"]), *range(259, 300)]
    sequences = [
        [1, *rng.choices(candidate_ids, k=rng.randrange(8)), 2] for _ in range(200)
    ]
    edge_cases = [None, [], [None, 10**6], [model.piece_to_id("<0xC3>")]]
    records = [
        {"number": index, "ids": ids}
        for index, ids in enumerate(sequences + edge_cases)
    ]
    df = records_to_dataframe(spark, records, "number int, ids array<int>")
    decoded = values(df.select("number", decode_pieces(col("ids"), vocabulary)))
    expected = [*map(model.decode, sequences), None, "", model.decode([0, 0]), "\ufffd"]
    assert [text for _, text in decoded] == expected
