"""Tests that token counts match the SentencePiece unigram encoder."""

import itertools
import random

import pytest

from farelake.llm import queries
from farelake.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    collect_sorted,
    random_text,
)
from tests.llm.models import small_vocabulary, make_unigram_copy


@pytest.fixture(scope="module")
def encoder(vocabulary, tmp_path_factory):
    return make_unigram_copy(
        tmp_path_factory.mktemp("twin") / "unigram.model", vocabulary
    ).model


def counts(spark, texts, vocabulary):
    return [
        row["n_tokens"]
        for row in collect_sorted(count_tokens(documents(spark, texts), vocabulary))
    ]


def test_document_token_counts_match_encoder(spark, source_dir, encoder):
    texts = run_corpus_sql("SELECT text FROM documents ORDER BY doc_id", source_dir)[
        "text"
    ]
    encoded = encoder.encode(texts.to_pylist())
    actual = collect_sorted(queries.token_counts(spark, source_dir))
    assert [row["n_tokens"] for row in actual] == [len(ids) for ids in encoded]


def test_edge_case_token_counts_match_encoder(spark, vocabulary, encoder):
    texts = [*EDGE_CASE_TEXTS, " " * 5000, "a" * 30_000, "-=" * 999, "▁ <s> <0x41>"]
    assert counts(spark, texts, vocabulary) == [
        len(encoder.encode(text or "")) for text in texts
    ]


def test_log_likelihood_matches_best_segmentation(spark, vocabulary, encoder):
    text = random_text(1, 200)
    (row,) = collect_sorted(count_tokens(documents(spark, [text]), vocabulary))
    assert row["log_likelihood"] == sum(encoder.get_score(encoder.encode(text)))


def test_counts_all_tokens_in_text_spanning_multiple_chunks(spark, vocabulary):
    text = random_text(2, 1000)
    short_count, long_count = counts(spark, [text, " ".join([text] * 600)], vocabulary)
    assert long_count == 600 * short_count


@pytest.mark.parametrize("byte_pieces", [True, False])
def test_tie_breaking_and_unknown_characters_match_encoder(
    spark, tmp_path, byte_pieces
):
    rng = random.Random(3)
    pieces = [
        "".join(p) for size in (2, 3, 4) for p in itertools.product("abé▁", repeat=size)
    ]
    # Length-proportional scores force ties between segmentations with different token counts.
    scores = {
        piece: -1.5 * len(piece) for piece in ["a", "b", "▁", *rng.sample(pieces, 60)]
    }
    vocabulary = small_vocabulary(tmp_path / "ties.model", scores, byte_pieces)
    texts = [
        "".join(rng.choices("aaabbb é中x", k=rng.randrange(30))) for _ in range(500)
    ]
    for batch in (texts, texts[:8]):
        assert counts(spark, batch, vocabulary) == list(
            map(len, vocabulary.model.encode(batch))
        )
