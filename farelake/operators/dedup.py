"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, row_number


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    ``order_by`` must break all ties between distinct rows so that retries are deterministic. Spark
    also applies the top-1 limit before the shuffle, so even a heavily skewed key shuffles only one
    row per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_recency", row_number().over(window))
        .filter("_recency = 1")
        .drop("_recency")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )
