"""Quality filters for repetition within a document, based on a word-level suffix array.

Suffixes with a common prefix are adjacent in a suffix array. They form an interval whose longest
common prefix (LCP) is a passage that occurs once per suffix. The spans of all maximal repeats are
merged, and a document is rejected if they cover too much of it or any repeat is too long.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from farelake.llm.batches import (
    measure_texts,
    sizes_to_offsets,
    run_start_mask,
    texts_to_buffer,
)
from farelake.llm.columns import add_result_columns

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

_MEASURES = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    covered_fraction double, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filter. Lengths are in words."""

    min_words: int = 20
    # N-gram size, and the maximum percentage of words covered by duplicate n-grams.
    window_words: int = 8
    max_repeat_percent: int = 30
    # Minimum repeat length, and the maximum fraction of word characters such repeats may cover.
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.4
    max_longest_repeat: int = 64


def judge_repetition(
    documents: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_column: str = "text",
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``) and
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
    - ``n_repeat_words``: words covered by duplicate n-grams, including overlapping occurrences;
    - ``repeat_spans``: the merged repeats, as 0-based word positions with exclusive ends;
      ``covered_fraction``, their fraction of ``word_chars``; and ``longest_repeat``;
    - ``base_failed``: too few words, or too many in duplicate n-grams;
    - ``kept``: all metrics are within their limits, which are inclusive.

    Null and empty texts have all-zero metrics and are rejected. Long texts are not truncated.
    Rows are evaluated independently, so duplicate rows get identical results and empty input
    returns no rows. Input columns pass through unless an added column has the same name and
    overwrites them.
    """
    metrics = measure_texts(
        col(text_column), _MEASURES, lambda texts: _measure_repetition(texts, limits)
    )
    base_failed = (col("n_words") < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * col("n_words")
    )
    within_limits = (col("covered_fraction") <= limits.max_covered_fraction) & (
        col("longest_repeat") <= limits.max_longest_repeat
    )
    flags = [
        base_failed.alias("base_failed"),
        (~base_failed & within_limits).alias("kept"),
    ]
    return add_result_columns(add_result_columns(documents, metrics), *flags)


def drop_repetitive(
    documents: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``judge_repetition``, with their columns unchanged."""
    nested_df = documents.select(
        struct("*").alias("document"), col(text_column).alias("text")
    )
    return judge_repetition(nested_df, limits).filter("kept").select("document.*")


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next.

    The last symbol must be unique. Each round of prefix doubling sorts only the suffixes that are
    still tied, and its ranks later determine one bit of every LCP length.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied_indices = np.arange(size)
    rank = np.zeros(size, np.int32)
    keys, ranks_by_round = symbols, []
    while len(tied_indices):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied_indices] = suffix_array[tied_indices][sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices, 0)
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        prefix_length = 1 << len(ranks_by_round)
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + prefix_length]
        ranks_by_round.append(rank.copy())

    pairs = np.flatnonzero(symbols[suffix_array[:-1]] == symbols[suffix_array[1:]])
    left = suffix_array[pairs]
    right = suffix_array[pairs + 1]
    pair_lcp = np.zeros(len(pairs), np.int64)
    for bit, ranks in reversed(list(enumerate(ranks_by_round))):
        pair_lcp[ranks[left + pair_lcp] == ranks[right + pair_lcp]] += 1 << bit
    lcp = np.zeros(size, np.int64)
    lcp[pairs] = pair_lcp
    return suffix_array, lcp


def _repeat_lengths(
    words: pa.Array, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the length of the longest repeat starting at each word, within the same text.

    All texts share one suffix array: each uses a disjoint alphabet and ends in a unique sentinel.
    """
    encoded_words = words.dictionary_encode()
    alphabet_size = len(encoded_words.dictionary) + 1
    word_positions = np.arange(len(words)) + text_indices
    symbols = np.repeat(
        np.arange(n_texts) * alphabet_size,
        np.bincount(text_indices, minlength=n_texts) + 1,
    )
    symbols[word_positions] += encoded_words.indices.to_numpy() + 1
    suffix_array, lcp = build_suffix_array(symbols)
    # A suffix shares its innermost LCP interval with whichever neighbour has the longer LCP.
    lengths = np.empty_like(lcp)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, 1))
    return lengths[word_positions]


def _merge_repeat_spans(
    lengths: np.ndarray, text_indices: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Merge repeats of at least ``min_length`` words and return the span starts and ends."""
    starts = np.flatnonzero(lengths >= min_length)
    ends = starts + lengths[starts]
    # A repeat with the same end as its predecessor can be extended left, so it is not maximal.
    is_maximal = run_start_mask(ends)
    starts = starts[is_maximal]
    ends = ends[is_maximal]
    is_span_start = run_start_mask(text_indices[starts]) | (starts > np.roll(ends, 1))
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure_repetition(texts: pa.Array, limits: RepetitionLimits) -> dict:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    char_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    word_chars = np.diff(char_offsets[word_offsets])

    lengths = _repeat_lengths(words, text_indices, len(texts))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, lengths)
    starts, ends = _merge_repeat_spans(lengths, text_indices, limits.window_words)
    n_repeat_words = np.bincount(text_indices[starts], ends - starts, len(texts))
    starts, ends = _merge_repeat_spans(lengths, text_indices, limits.min_repeat_words)
    covered_chars = np.bincount(
        text_indices[starts], char_offsets[ends] - char_offsets[starts], len(texts)
    )
    text_starts = word_offsets[text_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )

    data, offsets = texts_to_buffer(texts)
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)
        ),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()
        ],
        "n_repeat_words": n_repeat_words.astype(np.int64),
        "covered_fraction": covered_chars / np.maximum(word_chars, 1),
        "longest_repeat": longest_repeat,
        "repeat_spans": pa.ListArray.from_arrays(
            np.searchsorted(starts, word_offsets), spans
        ),
    }
