"""Detect benchmark passages in training documents by winnowing, using only Spark built-ins.

Winnowing (Schleimer et al., 2003) hashes every k-word n-gram and selects the minimum of every w
consecutive hashes as a fingerprint. Two texts that share w + k - 1 consecutive words therefore
share a fingerprint. Document and benchmark fingerprints are joined, and each match is expanded to
its surrounding windows, which are compared exactly. No shared window is missed, and hash
collisions cause no false positives.

Texts are tokenized once, and the search never shuffles full texts. A fingerprint that passes the
benchmark's Bloom filter carries only the few context words needed to expand the match.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    create_map,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farelake.llm.columns import (
    ascii_lower,
    join_results,
    document_key,
    let,
    numbers,
    add_result_columns,
)
from farelake.llm.sieve import bloom_prefilter
from farelake.operators.joins import lookup_join
from farelake.sources.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. Java's regex engine uses a
# lookup table for explicitly listed characters, which is many times faster than testing ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"

# Shorter n-grams are so common that nearly every document would match.
_MIN_NGRAM_WORDS = 4
# Enough for any word position within a chunk, leaving 44 bits for the hash.
_POSITION_BITS = 20
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Texts are winnowed in overlapping chunks to bound row size regardless of text length.
_CHUNK_WORDS = 1024


@dataclass(frozen=True)
class ContaminationRule:
    """Window size and the minimum percentage of matched words that flags a document."""

    window_words: int = 13
    min_hit_percent: int = 5


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. ASCII
    case and punctuation are ignored. The added columns are ``n_words``; ``hit_spans``, the merged
    window matches as zero-based, end-exclusive word ranges; ``n_hit``, the number of words they
    cover; ``item_ids``, the sorted distinct ids of matching items; and ``contaminated``.

    Null texts have no words, and long texts are not truncated. Each row is evaluated on its own
    text even if its id is null or duplicated. Items with a null id count towards hits but are not
    listed. An empty benchmark yields no hits. Added columns replace same-named input columns.
    """
    overlaps = _find_overlaps(documents, benchmark, rule, id_column, text_column)
    # Count words before the join so that the text is not shuffled if the caller drops it.
    n_words = regexp_count(coalesce(text_column, lit("")), lit(WORD))
    with_word_counts = add_result_columns(
        documents, n_words.cast("long").alias("n_words")
    )
    return add_result_columns(
        join_results(with_word_counts, document_key(id_column, text_column), overlaps),
        coalesce("hit_spans", array()).alias("hit_spans"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving all columns unchanged."""
    flagged = _find_overlaps(documents, benchmark, rule, id_column, text_column).filter(
        "contaminated"
    )
    key = document_key(id_column, text_column).alias("key")
    keyed = documents.select(struct("*").alias("document"), key)
    return keyed.join(flagged.select("key"), "key", "left_anti").select("document.*")


def winnow(df: DataFrame, spans: Collection[int]) -> DataFrame:
    """Emit one row per ``span`` and fingerprint of ``words``, with its ``position`` and ``hash``.

    Rows that share ``span`` consecutive words share a hash. Ties within a window go to the leftmost
    hash. N-gram hashes are built from shorter ones, so extra spans need little extra hashing.
    """
    ngram_sizes = {span: _ngram_size(span) for span in sorted(spans)}

    def select_fingerprints(hashes: Column, window: int) -> Column:
        # Pack the position into the low bits so that a window's minimum hash carries its position.
        packed = transform(
            hashes, lambda h, i: h.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
        )
        if window == 1:
            return packed
        return array_distinct(
            _sliding_aggregate(packed, [window], least, lambda minima: minima[window])
        )

    def fingerprint_spans(ngram_hashes: dict[int, Column]) -> Column:
        return array(
            *(
                select_fingerprints(ngram_hashes[n], span - n + 1)
                for span, n in ngram_sizes.items()
            )
        )

    word_hashes = transform("words", lambda word: xxhash64(word))
    by_span = _sliding_aggregate(
        word_hashes, ngram_sizes.values(), xxhash64, fingerprint_spans
    )
    # With a non-outer explode, Spark would winnow a second time to filter out empty arrays.
    return (
        df.withColumn("by_span", map_from_arrays(lit(list(ngram_sizes)), by_span))
        .select(*df.columns, explode_outer("by_span").alias("span", "kept"))
        .withColumn("kept", explode_outer("kept"))
        .filter(isnotnull("kept"))
        .withColumn("position", col("kept").bitwiseAND(_POSITION_MASK).cast("int"))
        .withColumn("hash", shiftright("kept", _POSITION_BITS))
        .drop("kept")
    )


def _sliding_aggregate(
    values: Column,
    widths: Collection[int],
    combine: Callable[[Column, Column], Column],
    finish: Callable[[dict[int, Column]], Column],
) -> Column:
    """Aggregate ``values`` over sliding windows and pass ``finish`` one array per width.

    Each window is combined from two shorter ones, which may overlap. Every array is computed once.
    """
    all_widths = {*widths, *(1 << power for power in range(max(widths).bit_length()))}

    def add_next_width(by_width: dict[int, Column]) -> Column:
        if len(by_width) == len(all_widths):
            return finish(by_width)
        width = min(all_widths - by_width.keys())
        previous = by_width[max(by_width)]
        shift = width - max(by_width)
        count = greatest(size(previous) - shift, lit(0))
        left = F.slice(previous, 1, count)
        right = F.slice(previous, shift + 1, count)
        combined = zip_with(left, right, lambda x, y: combine(x, y))
        return let(combined, lambda bound: add_next_width({**by_width, width: bound}))

    return let(values, lambda bound: add_next_width({1: bound}))


def _ngram_size(span: int) -> int:
    return min(span, max(_MIN_NGRAM_WORDS, span // 2 + 1))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(coalesce(text, lit(""))), lit(WORD), 0)


def _extract_passage(words: Column, start: Column, length: Column | int) -> Column:
    return concat_ws(" ", F.slice(words, start + 1, length))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows, each as a ``passage`` of ``length`` words."""

    def extract_passages(words: Column) -> Column:
        starts = numbers(0, greatest(size(words) - window_words, lit(0)))
        return transform(
            starts, lambda start: _extract_passage(words, start, window_words)
        )

    passage = explode(let(_tokenize(col("text")), extract_passages)).alias("passage")
    windows = (
        benchmark.select("item_id", passage).filter(col("passage") != "").distinct()
    )
    return windows.withColumn("length", size(split("passage", " ")))


def _split_into_chunks(texts: DataFrame, window_words: int) -> DataFrame:
    """Split each text into chunks of ``words``, each starting at word offset ``origin``.

    Chunks overlap so that every window is fully contained in a row.
    """

    def chunk_words(words: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            chunk = F.slice(words, offset + 1, _CHUNK_WORDS + window_words - 1).alias(
                "words"
            )
            return struct(size(words).alias("n_words"), offset.alias("origin"), chunk)

        return transform(sequence(lit(0), size(words), lit(_CHUNK_WORDS)), build_chunk)

    return texts.select("key", inline(let(_tokenize(col("text")), chunk_words)))


def _find_hash_matches(
    texts: DataFrame, windows: DataFrame, spans: dict[int, int]
) -> DataFrame:
    """Return the document fingerprints that also occur in a benchmark window.

    ``position`` is relative to the context ``words``, which start at offset ``origin`` in a text
    of ``n_words`` words.
    """
    tokenized = windows.select("length", split("passage", " ").alias("words"))
    benchmark_hashes = winnow(tokenized, spans.values()).filter(
        col("span") == _map_lookup(spans, "length")
    )
    benchmark_hashes = materialize(benchmark_hashes.select("hash", "span").distinct())

    document_hashes = winnow(_split_into_chunks(texts, max(spans)), spans.values())
    max_length = _map_lookup(
        {span: length for length, span in sorted(spans.items())}, "span"
    )
    context_start = greatest(col("position") - max_length + 1, lit(0))
    context = {
        "origin": col("origin") + context_start,
        "position": col("position") - context_start,
        "words": F.slice(
            "words", context_start + 1, col("position") - context_start + max_length
        ),
    }
    candidates = materialize(
        bloom_prefilter(document_hashes, benchmark_hashes, "hash").withColumns(context)
    )
    return lookup_join(candidates, benchmark_hashes, ["hash", "span"], "inner")


def _map_lookup(mapping: dict[int, int], column: str) -> Column:
    return create_map(*(lit(n) for pair in mapping.items() for n in pair))[col(column)]


def _candidate_passages(length: int, span: int) -> Column:
    """For a match on ``span``, return every ``length``-word passage containing its whole n-gram."""
    words = col("words")
    position = col("position")

    def build_candidate(start: Column) -> Column:
        absolute_start = (col("origin") + start).cast("long")
        passage = _extract_passage(words, start, length).alias("passage")
        return struct(
            passage,
            absolute_start.alias("start"),
            (absolute_start + length).alias("end"),
        )

    min_start = greatest(position + _ngram_size(span) - length, lit(0))
    max_start = when(col("span") == span, least(position, size(words) - length))
    return transform(numbers(min_start, max_start), build_candidate)


def _find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return overlap results by document key, only for documents containing a benchmark window."""
    windows = materialize(_build_benchmark_windows(benchmark, rule.window_words))
    # Short items need smaller spans. Round their lengths down to powers of two to limit the passes.
    lengths = [length for (length,) in windows.select("length").distinct().collect()]
    spans = {length: 1 << (length.bit_length() - 1) for length in lengths}
    spans[rule.window_words] = rule.window_words

    texts = documents.select(document_key(id_column, text_column), text_column).toDF(
        "key", "text"
    )
    candidates = concat(
        *(_candidate_passages(length, span) for length, span in spans.items())
    )
    n_words = col("n_words").cast("long")
    expanded = _find_hash_matches(texts, windows, spans).select(
        "key", n_words, inline(candidates)
    )
    passages = windows.select("passage").distinct()
    matches = materialize(
        lookup_join(expanded, passages, ["passage"], "inner").distinct()
    )

    matched_passages = matches.select("key", "passage").distinct()
    matched_items = lookup_join(
        matched_passages, windows.select("passage", "item_id"), ["passage"], "inner"
    )
    item_ids = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return materialize(_compute_coverage(matches, rule).join(item_ids, "key"))


def _compute_coverage(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Merge each document's matches into disjoint spans and apply the coverage threshold.

    A document has at most one match per word position and length.
    """
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("start") > coalesce(previous_max_end, lit(-1)), col("start"))
    spans = (
        matches.withColumn("opening", span_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy("key", "n_words", "start")
        .agg(F.max("end").alias("end"))
    )
    n_hit = F.sum(col("end") - col("start"))
    return spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
        n_hit.alias("n_hit"),
        (100 * n_hit >= rule.min_hit_percent * F.max("n_words")).alias("contaminated"),
    )
