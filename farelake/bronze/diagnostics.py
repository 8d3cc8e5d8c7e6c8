"""Ingestion diagnostics computed from the raw load history.

The unpartitioned windows in this module process only one row per load date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from farelake.operators.dedup import latest_per_key


def _prior_loads_window(*keys: str):
    return (
        Window.partitionBy(*keys)
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def merge_counts_by_load(raw_df: DataFrame, key: str) -> DataFrame:
    """Count the keys per load that an upsert would treat as inserted, updated, resent or stale.

    All loads are classified in one pass by comparing each key with its latest change in any prior
    load.
    """
    latest = col("newest")
    prior_latest = col("newest_before")
    return (
        raw_df.groupBy(key, "load_date")
        .agg(count("*").alias("rows"), F.max("modified_date").alias("newest"))
        .withColumn("newest_before", F.max(latest).over(_prior_loads_window(key)))
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("records_processed"),
            count_if(prior_latest.isNull()).alias("records_inserted"),
            count_if(latest > prior_latest).alias("records_updated"),
            count_if(latest == prior_latest).alias("records_resent"),
            count_if(latest < prior_latest).alias("records_stale"),
        )
        .withColumn(
            "target_rows", F.sum("records_inserted").over(Window.orderBy("load_date"))
        )
    )


def find_watermark_gaps(raw_trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Return trips with changes that a ``modified_date`` watermark misses, along with the reason.

    ``late_commit``: a version first arrived after the watermark had passed it. ``hard_delete``:
    an extracted trip was deleted at the source. ``never_extracted``: the trip appears only in the
    change feed.
    """
    # One row per load date, so safe to broadcast.
    watermarks = (
        raw_trips.groupBy("load_date")
        .agg(F.max("modified_date").alias("newest"))
        .select(
            "load_date", F.max("newest").over(_prior_loads_window()).alias("watermark")
        )
    )
    late_change = when(col("modified_date") <= col("watermark"), col("modified_date"))
    extracted_trips = (
        raw_trips.groupBy("trip_id", "modified_date")
        .agg(F.min("load_date").alias("load_date"))
        .join(broadcast(watermarks), "load_date")
        .groupBy("trip_id")
        .agg(F.max(late_change).alias("late_change"), lit(True).alias("extracted"))
    )
    latest_changes = latest_per_key(changes, ["trip_id"], ["change_version"])
    unpivot_expr = """stack(3,
        'late_commit', late_change,
        'hard_delete', IF(extracted AND change_operation = 'D', changed_at, NULL),
        'never_extracted', IF(extracted IS NULL, changed_at, NULL)) AS (reason, event_time)"""
    return (
        extracted_trips.join(latest_changes, "trip_id", "full")
        .selectExpr("trip_id", unpivot_expr)
        .filter("event_time IS NOT NULL")
    )
