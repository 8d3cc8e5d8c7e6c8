"""Exact row numbers, ranks and quantiles over groups too large for one task.

A plain window sorts each group in a single task, so it is only used for small inputs. Larger
inputs are range-partitioned, and each range computes its own running total, offset by the totals
of the preceding ranges.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    rank,
    spark_partition_id,
    struct,
    zeroifnull,
)

from farelake.operators.joins import lookup_join
from farelake.operators.sizing import is_small
from farelake.sources.scratch import materialize


def with_row_number(
    df: DataFrame, name: str, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not have ties."""
    return with_running_total(df, name, lit(1), group_by, order_by)


def with_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add an inclusive running total of ``weight`` per group. ``order_by`` must not have ties."""
    window = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    if is_small(df):
        return df.withColumn(name, F.sum(weight).over(window.partitionBy(*group_by)))

    # Spark samples the range boundaries, so materialize the partition IDs before using them twice.
    ranged = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged = materialize(ranged).withColumn("_piece", struct("_range", *group_by))
    preceding_ranges = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group continuing from an earlier range has an offset: at most one row per range.
    offsets = (
        ranged.groupBy("_piece", "_range", *group_by)
        .agg(F.sum(weight).alias("_weight"))
        .select("_piece", F.sum("_weight").over(preceding_ranges).alias("_offset"))
        .filter("_offset IS NOT NULL")
    )
    running_total = zeroifnull("_offset") + F.sum(weight).over(
        window.partitionBy("_piece")
    )
    with_offsets = ranged.join(broadcast(offsets), "_piece", "left")
    return with_offsets.select(*df.columns, running_total.alias(name))


def with_ranks(
    df: DataFrame, measure: str, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rank rows by ``measure`` in descending order; ties share a rank and leave gaps.

    ``scopes`` maps each output column to its grouping columns, which are empty for a global rank.
    Ties are aggregated before ranking, so a heavily skewed value is ranked as a single row.
    """
    order_by = [desc(measure)]
    if is_small(df):
        windows = {
            name: Window.partitionBy(*scopes[name]).orderBy(*order_by)
            for name in scopes
        }
        return df.withColumns(
            {n: rank().over(w).cast("bigint") for n, w in windows.items()}
        )

    ranked_df = df
    for name, group_by in scopes.items():
        # Use a struct as a null-safe join key: structs compare equal even with null fields.
        join_key = struct(measure, *group_by).alias("_tie")
        counts = df.groupBy(measure, *group_by).agg(F.count("*").alias("_rows"))
        cumulative = with_running_total(
            counts, "_through", col("_rows"), group_by, order_by
        )
        ranks = cumulative.select(join_key, expr("_through - _rows + 1").alias(name))
        ranked_df = lookup_join(ranked_df.select("*", join_key), ranks, ["_tie"]).drop(
            "_tie"
        )
    return ranked_df


def exact_quantiles(
    df: DataFrame, probs: Mapping[str, float]
) -> dict[str, float | None]:
    """Return each numeric column's value at position ``ceil(p * n)`` in ascending order.

    ``probs`` maps each column to its ``p``. Nulls are ignored; a column with no values
    yields ``None``.
    """
    values = df.select(*(col(name).cast("double") for name in probs))
    reaches_rank = lit(False)
    for name, count in zip(probs, values.agg(*map(F.count, probs)).first()):
        target_rank = math.ceil(Fraction(str(probs[name])) * count)
        reaches_rank |= (col("name") == name) & (col("through") >= target_rank)
    unpivoted_df = values.unpivot([], list(probs), "name", "value").dropna()
    counts = unpivoted_df.groupBy("name", "value").count()
    cumulative = with_running_total(
        counts, "through", col("count"), ["name"], ["value"]
    )
    quantiles = dict(
        cumulative.filter(reaches_rank).groupBy("name").min("value").collect()
    )
    return {name: quantiles.get(name) for name in probs}
