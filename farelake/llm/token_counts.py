"""Compute token counts for a unigram tokenizer without materializing the tokens.

The Viterbi algorithm runs over the vocabulary's Aho-Corasick matches. Each lattice node stores only
the score and token count of its best path, so no backpointers or token id lists are needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelake.llm.batches import measure_texts
from farelake.llm.columns import add_result_columns
from farelake.llm.pieces import Lattice, PieceVocabulary


def count_tokens(
    documents: DataFrame, vocabulary: PieceVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``log_likelihood`` for each text's best segmentation, without a shuffle.

    Follows SentencePiece's unigram encoder. Scores accumulate in single precision, and ties are
    broken in favor of the path with the longer last piece. Out-of-vocabulary characters count as
    one token per byte; in a model without byte fallback, a run of them counts as one token. Scores
    reset at each word, so rounding error does not accumulate over long texts.

    Null or empty text has zero tokens and a log-likelihood of zero. Rows are processed independently
    and without truncation, so duplicate rows get identical results and empty input gives empty
    output. Existing columns with the same names are overwritten.
    """
    result_schema = "n_tokens long, log_likelihood double"
    counts = measure_texts(
        col(text_column),
        result_schema,
        lambda texts: _count_tokens_batch(texts, vocabulary),
    )
    return add_result_columns(documents, counts)


def _count_tokens_batch(texts: pa.Array, vocabulary: PieceVocabulary) -> dict:
    lattice = Lattice(texts, vocabulary)
    best_scores = np.full(lattice.n_nodes, -np.inf, np.float32)
    best_scores[lattice.origins] = 0
    token_counts = np.zeros(lattice.n_nodes, np.int32)
    starts_with_unk, ends_with_unk = np.zeros((2, lattice.n_nodes), bool)
    unk_mask = lattice.pieces == vocabulary.unknown_id

    for nodes, edges in lattice.edges_in_order():
        scores = best_scores.take(lattice.starts.take(edges)) + lattice.scores.take(
            edges
        )
        improved_indices = np.flatnonzero(scores > best_scores.take(nodes))
        nodes = nodes.take(improved_indices)
        edges = edges.take(improved_indices)
        starts = lattice.starts.take(edges)
        is_unk = unk_mask.take(edges)
        prefix_counts = token_counts.take(starts)
        best_scores[nodes] = scores.take(improved_indices)
        token_counts[nodes] = prefix_counts + ~(is_unk & ends_with_unk.take(starts))
        starts_with_unk[nodes] = np.where(
            prefix_counts == 0, is_unk, starts_with_unk.take(starts)
        )
        ends_with_unk[nodes] = is_unk

    for edge, start, end in lattice.last_edges():
        if (score := best_scores[start] + lattice.scores[edge]) > best_scores[end]:
            is_unk = ends_with_unk[end] = unk_mask[edge]
            best_scores[end] = score
            token_counts[end] = token_counts[start] + (
                0 if is_unk and ends_with_unk[start] else 1
            )
            starts_with_unk[end] = (
                starts_with_unk[start] if token_counts[start] else is_unk
            )

    end_nodes = lattice.goals
    chunks_per_text = np.diff(
        np.searchsorted(lattice.chunk_offsets, lattice.text_offsets)
    )
    text_indices = np.repeat(np.arange(len(texts)), chunks_per_text)
    tokens_per_chunk = token_counts.take(end_nodes)
    # Avoid double-counting a run of unknown characters that spans a chunk boundary.
    tokens_per_chunk[1:] -= (
        ends_with_unk[end_nodes[:-1]]
        & starts_with_unk[end_nodes[1:]]
        & (np.diff(text_indices) == 0)
    )
    return {
        "n_tokens": np.bincount(text_indices, tokens_per_chunk, len(texts)).astype(
            np.int64
        ),
        "log_likelihood": np.bincount(
            text_indices, best_scores.take(end_nodes), len(texts)
        ),
    }
