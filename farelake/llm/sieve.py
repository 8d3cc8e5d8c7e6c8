"""Prefilter rows before a join using a Bloom filter of fixed size, regardless of build-side size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
)

# Maximum number of bitmap rows (two longs each), which caps the broadcast at 16 MB of values.
_BITMAP_WORDS = 1 << 20


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, hash_column: str
) -> DataFrame:
    """Return rows whose 64-bit ``hash_column`` may be in ``build_df``, without shuffling ``probe_df``.

    There are no false negatives. The false positive rate is about 1.5% per million build-side
    hashes, so an exact join must follow.
    """
    word_idx = shiftright(hash_column, 6).bitwiseAND(_BITMAP_WORDS - 1).alias("_word")
    bit_idx = col(hash_column).bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
    bitmap_df = build_df.groupBy(word_idx).agg(bit_or(mask).alias("_bits"))
    joined_df = probe_df.select("*", word_idx).join(broadcast(bitmap_df), "_word")
    return joined_df.filter(bit_get("_bits", bit_idx) == 1).select(probe_df.columns)
