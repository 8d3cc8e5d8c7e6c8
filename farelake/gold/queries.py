"""Predefined Gold jobs that run on a directory of raw extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when, zeroifnull

from farelake.defaults import BASELINE_DATE, RUN_DATE, RUN_ID
from farelake.functions.numbers import money_sum
from farelake.gold import star
from farelake.gold.build import (
    CONTROL_TOTALS,
    DRIVER_DAILY,
    MARTS,
    AUDIT_COLUMNS,
    build_gold,
    publish,
    get_star_schema_builders,
)
from farelake.operators.joins import union_all
from farelake.session import parallel_map
from farelake.silver.entities import ENTITIES, TRIPS, Entity
from farelake.silver.tables import SilverTable, make_cleansing_reader, stored
from farelake.sources.lake import Lake
from farelake.sources.readers import read_table, split_by_load_date
from farelake.sources.scratch import scratch_scope


def _build_and_publish_mart(
    spark: SparkSession, source_dir: str, mart_name: str, run_id: str
) -> DataFrame:
    with scratch_scope(spark):
        mart_df = MARTS[mart_name](make_cleansing_reader(spark, source_dir))
        return (
            publish(Lake.scratch(spark), mart_name, mart_df, run_id)
            .read()
            .drop(*AUDIT_COLUMNS)
        )


def gold_driver_performance(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Publish the driver mart: trips, revenue, rating and revenue ranks per driver."""
    return _build_and_publish_mart(spark, source_dir, "gold_driver_performance", run_id)


def gold_customer_behavior(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Publish the customer mart: lifetime value, ride frequency, segment and payment method."""
    return _build_and_publish_mart(spark, source_dir, "gold_customer_behavior", run_id)


def gold_peak_hours(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Publish the peak hours mart, flagging the top three hours by revenue."""
    return _build_and_publish_mart(spark, source_dir, "gold_peak_hours", run_id)


def gold_peak_zones(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Publish the peak zones mart, flagging the top five zones by pickup count."""
    return _build_and_publish_mart(spark, source_dir, "gold_peak_zones", run_id)


def silver_to_gold_run(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Write the Silver tables, build all four marts, and return the marts' control totals."""
    read_silver = make_cleansing_reader(spark, source_dir)
    lake = Lake.scratch(spark)

    def write_silver_table(entity: Entity) -> None:
        SilverTable(lake, entity).replace_all(read_silver(entity.name), run_id)

    parallel_map(spark, write_silver_table, ENTITIES.values())
    build_gold(lake, stored(lake), run_id)
    return union_all(
        spark.table(mart_name).agg(
            lit(mart_name).alias("mart"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(trips_column)).alias("trip_count"),
            money_sum(revenue_column).alias("revenue"),
        )
        for mart_name, (trips_column, revenue_column) in CONTROL_TOTALS.items()
    )


def gold_driver_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fully recompute completed trip counts and revenue per driver and day."""
    return DRIVER_DAILY.compute(make_cleansing_reader(spark, source_dir)("trips"))


def gold_driver_daily_refresh(
    spark: SparkSession, source_dir: str, baseline: date = BASELINE_DATE
) -> DataFrame:
    """Refresh the daily driver mart from ``baseline``, labelling rows with ``refresh_action``."""
    lake = Lake.scratch(spark)
    silver_trips = SilverTable(lake, TRIPS)
    for batch in split_by_load_date(read_table(spark, source_dir, "trips"), baseline):
        silver_trips.upsert(batch, RUN_ID)
        DRIVER_DAILY.refresh(lake, silver_trips.table)
    measures = struct(*DRIVER_DAILY.measures)
    initial_mart_df = DRIVER_DAILY.read(lake, version=0)
    baseline_df = initial_mart_df.select(*DRIVER_DAILY.keys, measures.alias("before"))
    action = (
        when(isnull("before"), "inserted")
        .when(col("before") != measures, "updated")
        .otherwise("kept")
    )
    refreshed_df = DRIVER_DAILY.read(lake).join(
        baseline_df, list(DRIVER_DAILY.keys), "left"
    )
    return refreshed_df.withColumn("refresh_action", action).drop("before")


def fact_trips(spark: SparkSession, source_dir: str, run_id: str = RUN_ID) -> DataFrame:
    """Write and register the star schema, and return its fact table."""
    lake = Lake.scratch(spark)
    builders = {
        **get_star_schema_builders(RUN_DATE),
        "dim_date": lambda _: dim_date(spark, source_dir),
    }
    build_gold(lake, make_cleansing_reader(spark, source_dir), run_id, builders)
    return spark.table("fact_trips").drop("trip_date", *AUDIT_COLUMNS)


def dim_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the driver dimension: one row per driver ID, excluding contact details."""
    read_silver = make_cleansing_reader(spark, source_dir)
    return star.dim_driver(read_silver("drivers"), read_silver("locations"))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension: one row per customer ID, excluding contact details."""
    read_silver = make_cleansing_reader(spark, source_dir)
    return star.dim_customer(read_silver("customers"), read_silver("locations"))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the location dimension, used for both pickups and dropoffs."""
    return star.dim_location(make_cleansing_reader(spark, source_dir)("locations"))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension, covering every year with a valid pickup in any raw extract."""
    return star.dim_date(read_table(spark, source_dir, "trips"), RUN_DATE)
