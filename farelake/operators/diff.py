"""Row-level diffs and checksums for comparing DataFrames."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    equal_null,
    isnotnull,
    isnull,
    size,
    struct,
    when,
    xxhash64,
)


def compare_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` key. Keys must be unique.

    Compares ``columns`` (default: all shared non-key columns) using null-safe equality. The result
    contains the keys, ``change_type``, ``changed_columns`` (null unless changed) and each side's
    full row as the structs ``old`` and ``new``.
    """
    if columns is None:
        columns = [
            name
            for name in new_df.columns
            if name in old_df.columns and name not in keys
        ]
    changed_columns = array_compact(
        array(
            *(when(~equal_null(f"old.{name}", f"new.{name}"), name) for name in columns)
        )
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(size("changed_columns") > 0, "changed")
    )
    return (
        old_df.select(*keys, struct("*").alias("old"))
        .join(new_df.select(*keys, struct("*").alias("new")), list(keys), "full")
        .withColumn(
            "changed_columns",
            when(isnotnull("old") & isnotnull("new"), changed_columns),
        )
        .withColumn("change_type", change_type)
        .filter("change_type IS NOT NULL")
    )


def fingerprint(df: DataFrame) -> tuple[int, Decimal | None]:
    """Return the row count and a checksum that is independent of ordering and partitioning.

    Requires a single scan and shuffles only partial aggregates.
    """
    columns = sorted(df.columns)
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first())
