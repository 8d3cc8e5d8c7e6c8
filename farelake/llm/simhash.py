"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming distance share a variant within half that distance. Each
distinct fingerprint therefore emits all such variants. The variants are shuffled, and fingerprints
that collide on a variant are verified and linked.

Variants are grouped by prefix to reduce shuffle volume. Each shuffled row represents all variants
of a fingerprint with the same leading bits, which form the shuffle key, and the receiving task
expands them. At radius 4, this shuffles 79 rows per fingerprint instead of 2,081 and finds the same
collisions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    to_json,
)

from farelake.llm.batches import measure_texts, run_start_mask
from farelake.llm.columns import join_results, document_key
from farelake.llm.components import connected_components
from farelake.operators.joins import flag_keys, lookup_join, union_all
from farelake.sources.scratch import materialize

BITS = 64
HASH_SEED = 42

_MIN_KEY_BITS = 12
_SPLIT_BITS = 8
_SHINGLES_PER_COUNT = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Configuration for SimHash fingerprinting and near-duplicate matching."""

    shingle_words: int = 4
    max_distance: int = 4
    # Buckets with more variants than this are split on a longer prefix. Does not affect results.
    bucket_variants: int = 1 << 20

    @property
    def flips(self) -> int:
        """Maximum bit flips per variant: half of ``max_distance``, rounded up."""
        return (self.max_distance + 1) // 2


def near_duplicate_groups(
    documents: DataFrame,
    method: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (a signed long) and ``component_id`` of each input row.

    ``component_id`` is the smallest id in the row's connected component. Texts without words,
    including nulls, have fingerprint zero and are matched normally; long texts are not truncated.
    Duplicate rows are preserved. Rows with a null id are matched normally but never supply the
    ``component_id``, so it is null if all ids in the component are null. Other columns are ignored.
    """
    grouped_df = _assign_groups(documents, method, id_column, text_column)
    group_stats_df = grouped_df.groupBy("root").agg(
        F.min("key.id").alias("least"), count("*").alias("size")
    )
    labeled_df = join_results(
        grouped_df,
        col("root"),
        materialize(group_stats_df.filter("size > 1").drop("size")),
    )
    component_id = coalesce("least", "key.id").alias("component_id")
    return labeled_df.select(
        col("key.id").alias(id_column), "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, with columns unchanged.

    Keeps the row with the smallest id, ordering nulls last. Ties are broken by the text hash and
    then the other columns, so exact duplicates are removed and the result is deterministic.
    """
    canonical_key = F.min(struct(isnull("key.id"), "key"))["key"].alias("key")
    canonical_df = (
        _assign_groups(documents, method, id_column, text_column)
        .groupBy("root")
        .agg(canonical_key)
    )
    non_text_fields = col("document").dropFields(f"`{text_column}`")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(to_json(non_text_fields))
    )
    key = document_key(id_column, text_column).alias("key")
    return (
        documents.select(struct("*").alias("document"), key)
        .withColumn("copy_number", row_number)
        .filter("copy_number = 1")
        .join(canonical_df, "key", "left_semi")
        .select("document.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a SimHash fingerprint from the bits set in over half of the word shingle hashes.

    Text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Return edges connecting distinct ``fingerprint`` values that match directly or transitively.

    The edges give the same connected components as all pairs within ``max_distance``, but are far
    fewer: fingerprints that collide on a variant are paired only with the fingerprint nearest to
    that variant, and each task reduces its pairs to a spanning forest.
    """
    spark = fingerprints.sparkSession
    n_full_buckets = (
        fingerprints.count()
        * _hamming_ball_size(BITS, method.flips)
        // method.bucket_variants
    )
    key_bits = min(BITS, max(_MIN_KEY_BITS, (4 * n_full_buckets).bit_length()))
    # These rows are small but expensive to process, so Spark must not coalesce partitions by size.
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_full_buckets + 1
    )
    return (
        _bucket_fingerprints(
            fingerprints.repartition(n_partitions, "fingerprint"), key_bits, method
        )
        .repartition(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _link_collisions(batches, method),
            "fingerprint long, linked long",
        )
    )


def _assign_groups(
    documents: DataFrame, method: SimHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (its group's minimum fingerprint)."""

    def compute_fingerprints(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.binary()).to_pylist()
        return {
            "fingerprint": [fingerprint(text, method.shingle_words) for text in encoded]
        }

    key = document_key(id_column, text_column).alias("key")
    fingerprint_col = measure_texts(
        col(text_column), "fingerprint long", compute_fingerprints
    )
    hashed_df = materialize(documents.select(key, fingerprint_col))
    components_df = connected_components(
        link_fingerprints(hashed_df.select("fingerprint").distinct(), method)
    )
    joined_df = lookup_join(
        hashed_df, components_df.toDF("fingerprint", "root"), ["fingerprint"]
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, distance) for distance in range(radius + 1))


def _bit_flip_masks(start: int, end: int, max_flips: int) -> np.ndarray:
    """Return all masks with up to ``max_flips`` bits set in ``[start, end)``, where 0 is the MSB."""
    bits = [1 << (BITS - 1 - position) for position in range(start, end)]
    masks = [
        sum(subset)
        for n_flips in range(max_flips + 1)
        for subset in combinations(bits, n_flips)
    ]
    return np.array(masks, np.uint64)


def _select_by_flip_count(choices: list[Column]) -> Column:
    return array(*choices)[bit_count("flipped")]


def _bucket_fingerprints(
    fingerprints: DataFrame, key_bits: int, method: SimHash
) -> DataFrame:
    """Return one bucketed row per fingerprint and ``flipped`` mask of its first ``key_bits`` bits.

    Near-duplicates share a prefix, which skews bucket sizes. Skewed buckets are split on longer
    prefixes until they are within the size limit. In the worst case a bucket holds a single
    variant, which only a few fingerprints can generate.
    """
    flips_left = range(method.flips, -1, -1)
    pending_df, prev_key_bits, completed_dfs = (
        fingerprints.withColumn("flipped", lit(0).cast("long")),
        0,
        [],
    )
    while True:
        masks = [
            lit(_bit_flip_masks(prev_key_bits, key_bits, n).view(np.int64))
            for n in flips_left
        ]
        flip_mask = col("flipped").bitwiseOR(col("mask"))
        bucket = (
            col("fingerprint").bitwiseXOR(flip_mask).bitwiseAND(-1 << (BITS - key_bits))
        )
        bucketed_df = pending_df.withColumn(
            "mask", explode(_select_by_flip_count(masks))
        ).select(
            bucket.alias("bucket"),
            lit(key_bits).alias("key_bits"),
            "fingerprint",
            flip_mask.alias("flipped"),
        )
        n_variants = _select_by_flip_count(
            [lit(_hamming_ball_size(BITS - key_bits, n)) for n in flips_left]
        )
        bucket_sizes_df = bucketed_df.groupBy("bucket").agg(
            F.sum(n_variants).alias("load")
        )
        skewed_df = materialize(
            bucket_sizes_df.filter(col("load") > method.bucket_variants).select(
                "bucket"
            )
        )
        if key_bits == BITS or skewed_df.isEmpty():
            return union_all([*completed_dfs, bucketed_df])
        flagged_df = flag_keys(bucketed_df, skewed_df, "is_crowded")
        completed_dfs.append(flagged_df.filter("NOT is_crowded").drop("is_crowded"))
        pending_df = materialize(
            flagged_df.filter("is_crowded").select("fingerprint", "flipped")
        )
        prev_key_bits, key_bits = key_bits, min(BITS, key_bits + _SPLIT_BITS)


def _link_collisions(
    batches: Iterator[pa.RecordBatch], method: SimHash
) -> Iterator[pa.RecordBatch]:
    """Expand each bucket's variants and link colliding fingerprints within ``max_distance``."""
    mask_cache: dict[int, list[np.ndarray]] = {}
    for buckets in _iter_complete_buckets(batches):
        boundaries = np.flatnonzero(run_start_mask(buckets[0]))[1:]
        candidate_pairs = []
        for _, key_widths, fingerprints, prefix_masks in np.split(
            buckets, boundaries, axis=1
        ):
            key_bits = int(key_widths[0])
            if key_bits not in mask_cache:
                mask_cache[key_bits] = [
                    _bit_flip_masks(key_bits, BITS, n)
                    for n in range(method.flips, -1, -1)
                ]
            candidate_pairs.append(
                _find_colliding_pairs(fingerprints, prefix_masks, mask_cache[key_bits])
            )
        pairs = np.hstack(candidate_pairs)
        verified = pairs[
            :, np.bitwise_count(pairs[0] ^ pairs[1]) <= method.max_distance
        ]
        yield pa.record_batch(
            list(_build_spanning_forest(verified).view(np.int64)),
            ["fingerprint", "linked"],
        )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk sorted batches on bucket boundaries, yielding matrices with one row per column."""
    remainder = np.empty((4, 0), np.uint64)
    for batch in batches:
        batch_matrix = np.array(
            [column.to_numpy() for column in batch.columns], np.int64
        )
        buffer = np.hstack([remainder, batch_matrix.view(np.uint64)])
        complete, remainder = np.split(
            buffer, [np.argmax(buffer[0] == buffer[0, -1])], axis=1
        )
        if complete.size:
            yield complete
    if remainder.size:
        yield remainder


def _find_colliding_pairs(
    fingerprints: np.ndarray,
    prefix_masks: np.ndarray,
    suffix_masks_by_flips_used: list[np.ndarray],
) -> np.ndarray:
    """Return distinct pairs of a fingerprint and the fingerprint nearest to a variant they share."""
    variants, source_rows = [], []
    for flips_used, suffix_masks in enumerate(suffix_masks_by_flips_used):
        rows = np.flatnonzero(np.bitwise_count(prefix_masks) == flips_used)
        variants.append(
            ((fingerprints[rows] ^ prefix_masks[rows])[:, None] ^ suffix_masks).ravel()
        )
        source_rows.append(np.repeat(rows, len(suffix_masks)))
    variants = np.concatenate(variants)
    source_rows = np.concatenate(source_rows)
    sorted_variants = np.sort(variants)
    duplicates = sorted_variants[~run_start_mask(sorted_variants)]
    if not len(duplicates):
        return np.empty((2, 0), np.uint64)
    has_collision = (
        duplicates.take(np.searchsorted(duplicates, variants), mode="clip") == variants
    )
    variants = variants[has_collision]
    source_rows = source_rows[has_collision]
    order = np.lexsort(
        (np.bitwise_count(variants ^ fingerprints[source_rows]), variants)
    )
    source_rows = source_rows[order]
    is_nearest = run_start_mask(variants[order])
    nearest_rows = source_rows[is_nearest][np.cumsum(is_nearest) - 1]
    pair_keys = np.unique((source_rows * len(fingerprints) + nearest_rows)[~is_nearest])
    return fingerprints[np.array(np.divmod(pair_keys, len(fingerprints)))]


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Reduce ``pairs`` to at most one edge per fingerprint, preserving connected components."""
    nodes, edges = np.unique(pairs.ravel(), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    return np.array([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))].copy(
        order="C"
    )
