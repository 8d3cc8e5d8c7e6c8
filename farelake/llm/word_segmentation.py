"""Viterbi word segmentation of concatenated names such as ``cheappills``, using unigram counts."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from farelake.operators.joins import lookup_join

# Maximum length of a hostname label. Longer letter sequences are split into several names.
MAX_NAME_LETTERS = 63


@dataclass(frozen=True)
class Lexicon:
    """A unigram model: one ``count`` per distinct ``word``, and the ``total`` word count."""

    counts: DataFrame
    total: int


def extract_names(text: Column) -> Column:
    """Tokenize text into lowercase letter sequences, returning an empty array for null."""
    pattern = lit(rf"\p{{L}}{{1,{MAX_NAME_LETTERS}}}")
    return regexp_extract_all(lower(coalesce(text, lit(""))), pattern, 0)


def segment_names(names: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into its most probable ``words``.

    The lexicon can be of any size because it is joined to the names' substrings. An
    out-of-vocabulary word gets the probability of a word seen once, divided by ten for each letter.
    Ties are broken in favour of the longer last word.
    """
    total = max(lexicon.total, 1)

    @arrow_udf("array<string>")
    def segment_batch(names: pa.Array, word_counts: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), word_counts.to_pylist())
        splits = [split_name(name, dict(counts), total) for name, counts in pairs]
        return pa.array(splits, pa.list_(pa.string()))

    def substrings_from(start: Column) -> Column:
        lengths = sequence(lit(1), F.length("name") - start + 1)
        return transform(lengths, lambda length: col("name").substr(start, length))

    substrings = flatten(transform(sequence(lit(1), F.length("name")), substrings_from))
    distinct_names = names.select("name").filter(F.length("name") > 0).distinct()
    candidates = distinct_names.withColumn("word", explode(array_distinct(substrings)))
    entries = collect_list(when(isnotnull("count"), struct("word", "count")))
    grouped_by_name = lookup_join(candidates, lexicon.counts, ["word"]).groupBy("name")
    return grouped_by_name.agg(map_from_entries(entries).alias("known")).select(
        "name", segment_batch("name", "known").alias("words")
    )


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Return the segmentation of ``name`` that maximizes the product of word probabilities."""

    def log_probability(word: str) -> float:
        return (
            math.log10(counts[word]) if word in counts else -len(word)
        ) - math.log10(total)

    best: list[tuple[float, list[str]]] = [(0.0, [])]
    for end in range(1, len(name) + 1):
        scores = [
            best[start][0] + log_probability(name[start:end]) for start in range(end)
        ]
        start = scores.index(max(scores))
        best.append((scores[start], [*best[start][1], name[start:end]]))
    return best[-1][1]
