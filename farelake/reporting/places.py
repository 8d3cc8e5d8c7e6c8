"""Reports by city and zone."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    percentile_approx,
    to_date,
    when,
    zeroifnull,
)

from farelake.functions.numbers import MONEY, mean, money_sum, ratio
from farelake.functions.times import period_start
from farelake.gold.marts import PEAK_HOURS, compute_pickup_totals
from farelake.gold.star import dim_location
from farelake.operators.joins import lookup_join
from farelake.silver.entities import completed

UNKNOWN = "UNKNOWN"

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def with_city(df: DataFrame, locations: DataFrame, join_key: str) -> DataFrame:
    """Add ``city`` by joining to locations on ``join_key``, defaulting to ``UNKNOWN``."""
    return _join_location_columns(df, locations, join_key, {"city": "city"})


def with_pickup_city(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the ``city`` of each trip's pickup location."""
    return with_city(trips, locations, "pickup_location_id")


def _join_location_columns(
    df: DataFrame, locations: DataFrame, join_key: str, aliases: Mapping[str, str]
) -> DataFrame:
    location_lookup = locations.select("location_id", *aliases).toDF(
        join_key, *aliases.values()
    )
    return lookup_join(df, location_lookup, [join_key]).fillna(
        UNKNOWN, list(aliases.values())
    )


def revenue_by_zone_map(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return every location with its coordinates and pickup revenue."""
    totals = compute_pickup_totals(trips).withColumnRenamed(
        "location_id", "location_key"
    )
    return (
        dim_location(locations)
        .join(totals, "location_key", "left")
        .withColumns(
            {
                "trip_count": zeroifnull("trip_count"),
                "revenue": zeroifnull("revenue").cast(MONEY),
                "average_fare": ratio("revenue", "trip_count"),
            }
        )
    )


def zone_flows(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, distance and duration by pickup and dropoff zone."""
    flows = completed(trips)
    for prefix in ("pickup", "dropoff"):
        aliases = {"city": f"{prefix}_city", "zone_name": f"{prefix}_zone"}
        flows = _join_location_columns(
            flows, locations, f"{prefix}_location_id", aliases
        )
    return flows.groupBy(
        "pickup_city", "pickup_zone", "dropoff_city", "dropoff_zone"
    ).agg(
        count("*").alias("trip_count"),
        money_sum("total_amount").alias("revenue"),
        mean("trip_distance_miles").alias("avg_distance"),
        avg("trip_duration_min_calc").alias("avg_duration_min"),
    )


def peak_hour_flag(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank each city's pickup hours by revenue and label them ``Peak`` or ``Off-Peak``."""
    rank = (
        F.rank()
        .over(Window.partitionBy("city").orderBy(desc("revenue")))
        .cast("bigint")
    )
    flag = when(rank <= PEAK_HOURS, "Peak").otherwise("Off-Peak")
    return (
        with_pickup_city(completed(trips), locations)
        .groupBy("city", "pickup_hour")
        .agg(money_sum("total_amount").alias("revenue"))
        .withColumns({"revenue_rank": rank, "peak_flag": flag})
    )


def cancellation_rate(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute cancellations as a share of all trips per city and month.

    No-shows are counted separately from cancellations.
    """
    status = col("trip_status")
    return (
        with_pickup_city(trips, locations)
        .groupBy("city", period_start("trip_date", "month").alias("month_start"))
        .agg(
            count("*").alias("total_trips"),
            count_if(status == "CANCELLED").alias("cancelled_trips"),
            count_if(status == "NOSHOW").alias("no_show_trips"),
        )
        .withColumn("cancellation_rate", ratio("cancelled_trips", "total_trips"))
    )


def supply_demand(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare request counts to driver-days with a completed trip, per zone and request hour."""
    zones = locations.selectExpr(
        "location_id AS pickup_location_id", "city", "zone_name"
    )
    is_completed = col("trip_status") == "COMPLETED"
    request_ts = col("request_datetime")
    driver_days = count_distinct(
        when(is_completed, col("driver_id")), to_date(request_ts)
    )
    return (
        lookup_join(trips, zones, ["pickup_location_id"], "inner")
        .groupBy(
            "city", "zone_name", hour(request_ts).cast("bigint").alias("request_hour")
        )
        .agg(
            count("*").alias("requests"),
            count_if(is_completed).alias("completed_trips"),
            driver_days.alias("driver_days"),
        )
        .withColumn("requests_per_driver", ratio("requests", "driver_days"))
    )


def approx_amount_percentiles(
    trips: DataFrame, locations: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 trip amounts per city.

    Uses mergeable sketches with a relative rank error of ``1 / accuracy``.
    """
    estimates = percentile_approx("total_amount", list(PERCENTILES.values()), accuracy)
    return (
        with_pickup_city(completed(trips), locations)
        .groupBy("city")
        .agg(
            count("*").alias("trip_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
