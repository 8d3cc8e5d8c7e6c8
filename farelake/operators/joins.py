"""Skew-resistant lookup joins that avoid sending all rows of a hot key to a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from farelake.operators.sizing import (
    is_small,
    materialize_for_stats,
    materialize_for_reuse,
)

# Number of most frequent keys in the top-k sketch. Any other key has under 0.1% of the rows.
HOT_KEY_SKETCH_SIZE = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join ``df`` to a lookup table with few rows per key.

    Broadcasts ``lookup_df`` if it is small enough. If both sides are large, uses a shuffle join
    and salts the hot keys of ``df`` to spread them across tasks.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or an inner join, not {how!r}")
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if is_small(df):
        return df.join(lookup_df, list(keys), how)
    return _salted_join(materialize_for_reuse(df), lookup_df, keys, how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted by input partition, replicating their lookup rows for each salt.

    A key is hot if a fixed-size sketch estimates that it exceeds half an average shuffle partition.
    The input partition ID is a better salt than a row hash, which is the same for duplicate rows,
    or a random number, which would change on task retry.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cast join keys to the same types so that both sides hash identically (e.g. int vs. bigint).
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))
    hashes_df = df.select(key_hash.alias("key"))
    total_rows, top_keys = hashes_df.selectExpr(
        "count(*)", f"approx_top_k(key, {HOT_KEY_SKETCH_SIZE})"
    ).first()
    hot_key_hashes = [
        key for key, count in top_keys if 2 * count * num_partitions > total_rows
    ]
    if not hot_key_hashes:
        return df.join(lookup_df, list(keys), how)
    num_salts = when(key_hash.isin(hot_key_hashes), num_partitions).otherwise(1)
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def flag_keys(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column marking rows that match ``keys``, whose rows must be distinct.

    The key set is usually a tiny subset of a large table, which the optimizer cannot estimate.
    Materializing it gives accurate statistics, so it can be broadcast when small enough, avoiding
    a shuffle of the wide rows in ``df``.
    """
    joined_df = lookup_join(
        df, materialize_for_stats(keys).withColumn(flag_column, lit(True)), keys.columns
    )
    return joined_df.withColumn(flag_column, isnotnull(flag_column))


def flag_orphans(
    df: DataFrame, foreign_key: str, parent_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column marking rows whose ``foreign_key`` is missing from ``parent_keys``.

    Null keys are not flagged, and duplicate parent keys do not duplicate rows. If the parent is
    too large to broadcast, only distinct keys are anti-joined against it, and the few unmatched
    keys are joined back to ``df``.
    """
    parent_df = parent_keys.toDF(foreign_key)
    if is_small(parent_df):
        flagged_df = flag_keys(df, parent_df.distinct(), flag_column)
        return flagged_df.withColumn(
            flag_column, isnotnull(foreign_key) & ~col(flag_column)
        )
    orphan_keys = (
        df.select(foreign_key)
        .distinct()
        .join(parent_df.distinct(), foreign_key, "left_anti")
    )
    return flag_keys(df, orphan_keys, flag_column)
