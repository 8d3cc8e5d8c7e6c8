"""Predefined jobs that build versioned tables from raw extracts and then operate on them."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, regexp_extract

from farelake.defaults import AS_OF, BASELINE_DATE, LOAD_TIME, RUN_DATE, RUN_ID
from farelake.functions.fares import surge_multiplier
from farelake.functions.numbers import MONEY, money_sum
from farelake.operators.diff import compare_rows
from farelake.operators.joins import union_all
from farelake.operators.merge import delete_where
from farelake.session import parallel_map
from farelake.silver.entities import PAYMENTS, TRIPS, TRIP_SUMMARY_COLUMNS
from farelake.silver.tables import SilverTable, make_cleansing_reader
from farelake.sources.lake import SILVER, Lake
from farelake.sources.readers import (
    read_table,
    records_to_dataframe,
    split_by_load_date,
)
from farelake.versioning import history, maintenance

# A version is committed after each of these load dates, as well as after the latest load.
QUARTERLY_LOADS = (
    date(2025, 10, 1),
    date(2026, 1, 1),
    date(2026, 4, 1),
    date(2026, 7, 1),
)

REPORT_TIMES = (
    datetime(2025, 9, 30),
    datetime(2026, 1, 1, 1),
    datetime(2026, 8, 1),
    datetime(2026, 10, 2),
)

# Columns compared to detect whether a trip has changed.
TRACKED_COLUMNS = (
    "customer_id",
    "driver_id",
    "driver_rating",
    "fare_amount",
    "pickup_datetime",
    "tip_amount",
    "total_amount",
    "trip_status",
)


def _totals_by_status(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "trip_status").agg(
        count("*").alias("row_count"), money_sum("total_amount").alias("total_amount")
    )


def shallow_clone(
    spark: SparkSession, source_dir: str, cutoff_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Delete different rows from a shallow clone and its source, and return totals per snapshot.

    The clone retains only completed trips, while the source drops trips before ``cutoff_date``.
    """
    lake = Lake.scratch(spark)
    trips = SilverTable(lake, TRIPS)
    trips.replace_all(make_cleansing_reader(spark, source_dir)("trips"), RUN_ID)
    source = trips.table
    clone = history.shallow_clone(source, f"{lake.root}/sandbox/{source.name}")
    delete_where(clone, col("trip_status") != "COMPLETED")
    delete_where(source, col("trip_date") < cutoff_date)
    snapshots = {
        "clone_initial": clone.read(0),
        "clone": clone.read(),
        "source": source.read(),
    }
    combined_df = union_all(
        df.withColumn("snapshot", lit(name)) for name, df in snapshots.items()
    )
    return _totals_by_status(combined_df, "snapshot")


def deep_clone(
    spark: SparkSession, source_dir: str, baseline: date = BASELINE_DATE
) -> DataFrame:
    """Deep clone Silver payments as of ``baseline``; read the clone after expiring that version."""
    lake = Lake.scratch(spark)
    raw_df = read_table(spark, source_dir, "payments")
    source = lake.table(SILVER, PAYMENTS.table_name)
    source.overwrite(PAYMENTS.cleanse(split_by_load_date(raw_df, baseline)[0]))
    archive = history.deep_clone(source, f"{lake.root}/archive/{source.name}")
    source.overwrite(PAYMENTS.cleanse(raw_df))
    source.expire(through=0)
    return archive.read().select(
        "payment_code",
        "payment_id",
        "trip_id",
        "payment_method",
        "payment_status",
        "amount",
        "processed_datetime",
        "gateway_reference",
        "modified_date",
    )


def schema_evolution(
    spark: SparkSession, source_dir: str, baseline: date = BASELINE_DATE
) -> DataFrame:
    """Evolve the schema by adding ``surge_multiplier`` to trips loaded after ``baseline``."""
    baseline_df, incremental_df = split_by_load_date(
        make_cleansing_reader(spark, source_dir)("trips"), baseline
    )
    table = Lake.scratch(spark).table(SILVER, TRIPS.table_name)
    table.overwrite(baseline_df)
    table.append(
        incremental_df.withColumn("surge_multiplier", surge_multiplier()), evolve=True
    )
    return table.read().select(
        "trip_code", "trip_date", "pickup_hour", "total_amount", "surge_multiplier"
    )


def cluster_by_driver_and_date(
    spark: SparkSession, source_dir: str, files: int = 64
) -> DataFrame:
    """Cluster Silver trips by driver and date, and return each trip with its output file number."""
    table = Lake.scratch(spark).table(SILVER, TRIPS.table_name)
    table.overwrite(make_cleansing_reader(spark, source_dir)("trips"))
    clustered_snapshot = maintenance.cluster(
        table, ["driver_id", "trip_date"], files
    ).snapshot
    file_no = regexp_extract("_file", r"/part-(\d+)[^/]*$", 1).cast("bigint")
    return clustered_snapshot.read(spark, with_files=True).select(
        "trip_code", "driver_id", "trip_date", "total_amount", file_no.alias("file_no")
    )
