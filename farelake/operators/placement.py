"""Deduplicate by key in the same shuffle that prepares rows for a partitioned write.

All versions of a key nearly always share a partition, so that shuffle already co-locates them. A
pass over the key columns finds the exceptions and emits an override row for the key in each
affected partition. Full rows are therefore shuffled once, however many exceptions there are.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    first,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from farelake.operators.dedup import latest_per_key

# Partitions with more rows than this are split by key across multiple tasks.
ROWS_PER_TASK = 500_000

# Column that holds the original row as a struct for deletes, and null for all other rows.
DELETION = "_deletion"

# Row roles within a key and partition, in order of precedence: overrides, incoming, stored.
_REMOVE_KEY, _IGNORE_OFFERED, _OFFERED, _STORED = range(4)


def with_deletion(df: DataFrame, is_delete: Column) -> DataFrame:
    """Add the ``DELETION`` column, populated for rows matching ``is_delete``."""
    return df.withColumn(DELETION, when(is_delete, struct(*df.columns)))


def place(partition_by: str | None) -> Column:
    """Return a row's partition value, wrapped in a struct for null-safe comparison."""
    return struct((col(partition_by) if partition_by else lit(0)).alias("value"))


def summarize_keys(
    offered: DataFrame,
    partition_by: str | None,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return each key's row count (``_rows``) and whether it spans partitions (``_is_spread``).

    ``_sequence``, ``_place`` and ``DELETION`` come from the key's latest row.
    """
    partition = place(partition_by)
    sequence = struct(*order_by).alias("_sequence")
    summary = offered.groupBy(*keys).agg(
        count("*").alias("_rows"),
        (F.min(partition) != F.max(partition)).alias("_is_spread"),
        F.max(struct(sequence, partition.alias("_place"), DELETION)).alias("_latest"),
    )
    return summary.select(*keys, "_rows", "_is_spread", "_latest.*")


def build_key_overrides(
    key_summary: DataFrame,
    offered: DataFrame,
    partition_by: str | None,
    keys: Sequence[str],
    is_stale: Column | bool = False,
    stored_partition_column: str | None = None,
) -> DataFrame:
    """Build an override for each given key in each partition that will not hold its latest row.

    An override drops all of the key's rows from that partition, or only the incoming ones if the
    key ``is_stale``. ``stored_partition_column`` holds the partition of the key's stored row.
    """
    is_stale = lit(is_stale)
    role = when(is_stale, _IGNORE_OFFERED).otherwise(_REMOVE_KEY).alias("_role")
    destination = when(~is_stale & isnull(DELETION), col("_place")).alias("_landing")
    key_roles = key_summary.select(*keys, role, destination)
    key_partitions = offered.select(*keys, place(partition_by).alias("_at"))
    join_condition = [key_partitions[key].eqNullSafe(key_roles[key]) for key in keys]
    overrides = key_partitions.join(key_roles, join_condition).select(
        key_roles["*"], "_at"
    )
    if stored_partition_column:
        stored_keys = key_summary.filter(isnotnull(stored_partition_column))
        overrides = overrides.union(
            stored_keys.select(*keys, role, destination, stored_partition_column)
        )
    partition_columns = [col("_at.value").alias(partition_by)] if partition_by else []
    required_overrides = overrides.filter(~equal_null("_at", "_landing"))
    return required_overrides.select(*keys, "_role", *partition_columns).distinct()


def deduplicate_per_partition(
    offered: DataFrame,
    overrides: DataFrame,
    partition_by: str | None,
    keys: Sequence[str],
    order_by: Sequence[str],
    total_rows: int,
    max_per_key: int,
    stored_df: DataFrame | None = None,
) -> DataFrame:
    """Keep the latest incoming or else the stored row per partition and key, subject to overrides.

    The result is partitioned and sorted for writing. ``total_rows`` counts both incoming and
    stored rows, and ``max_per_key`` is the largest number of incoming rows for any one key.
    """
    if max_per_key > ROWS_PER_TASK:
        offered = latest_per_key(offered, keys, order_by)
    df = offered.withColumn("_role", lit(_OFFERED))
    if stored_df is not None:
        stored_df = stored_df.withColumn("_role", lit(_STORED))
        df = stored_df.unionByName(df, allowMissingColumns=True)
    if partition_by:
        df = _repartition_with_salt(df, overrides, partition_by, keys, total_rows)
    else:
        df = df.unionByName(overrides, allowMissingColumns=True)

    shuffle_keys = [partition_by, "_piece"] if partition_by else []
    window = Window.partitionBy(*shuffle_keys, *keys).orderBy(
        "_role", *map(desc, order_by)
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    role = col("_role")
    first_role = first("_role").over(window)
    # As in a join, a null key matches no stored row.
    has_null_key = reduce(operator.or_, map(isnull, keys))
    keep_row = when(
        role == _STORED, first_role.isin(_IGNORE_OFFERED, _STORED) | has_null_key
    )
    keep_row = keep_row.otherwise((role == _OFFERED) & (row_number().over(window) == 1))
    return (
        df.withColumn("_stays", keep_row)
        .filter("_stays")
        .drop("_stays", "_role", "_piece")
    )


def _repartition_with_salt(
    records: DataFrame,
    overrides: DataFrame,
    partition_by: str,
    keys: Sequence[str],
    total_rows: int,
) -> DataFrame:
    """Union both inputs and repartition, salting large partitions by key hash in ``_piece``."""
    df = records.unionByName(overrides, allowMissingColumns=True)
    num_salts = lit(1)
    if total_rows > ROWS_PER_TASK:
        required_salts = ceil(count("*") / ROWS_PER_TASK).alias("_pieces")
        salt_counts = records.groupBy(col(partition_by).alias("_large")).agg(
            required_salts
        )
        large_partitions = broadcast(salt_counts.filter("_pieces > 1"))
        df = df.join(large_partitions, equal_null(partition_by, "_large"), "left")
        num_salts = coalesce("_pieces", num_salts)
    df = df.withColumn("_piece", pmod(xxhash64(*keys), num_salts)).drop(
        "_large", "_pieces"
    )
    num_tasks = math.ceil(total_rows / ROWS_PER_TASK)
    if num_tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(num_tasks, partition_by, "_piece")
    return df.repartition(partition_by, "_piece")
