"""Reports on driver performance and fleet utilization."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    row_number,
    struct,
)

from farelake.functions.numbers import ratio
from farelake.functions.text import full_name
from farelake.functions.times import explode_periods
from farelake.gold.marts import compute_driver_totals
from farelake.gold.star import deduplicate_by_driver_id
from farelake.operators.joins import lookup_join
from farelake.operators.ranking import exact_quantiles, with_ranks
from farelake.operators.sizing import materialize_for_stats
from farelake.reporting.places import with_city, with_pickup_city
from farelake.silver.entities import completed
from farelake.sources.scratch import materialize

GRAINS = ("day", "month", "year")

# Ratings at or below this threshold count as low.
LOW_RATING = Decimal("3.0")


def top_drivers(trips: DataFrame, drivers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` drivers by revenue, breaking ties by ascending driver code."""
    sort_keys = [desc("total_revenue"), "driver_code"]
    top_totals = compute_driver_totals(trips, drivers).orderBy(*sort_keys).limit(top_n)
    return top_totals.select(
        row_number().over(Window.orderBy(*sort_keys)).cast("bigint").alias("place"),
        "driver_code",
        full_name().alias("full_name"),
        "total_trips",
        "total_revenue",
        "average_rating",
        "revenue_per_day",
    )


def driver_rank_by_home_city(
    trips: DataFrame, drivers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Rank drivers by revenue within their home city, to compare drivers in the same market."""
    totals = compute_driver_totals(trips, drivers)
    totals_with_city = with_city(totals, locations, "home_location_id").selectExpr(
        "city AS home_city", "driver_code", "total_trips", "total_revenue"
    )
    return with_ranks(
        materialize_for_stats(totals_with_city),
        "total_revenue",
        {"revenue_rank": ["home_city"]},
    )


def driver_outliers(
    trips: DataFrame,
    drivers: DataFrame,
    trips_quantile: float = 0.75,
    rating_quantile: float = 0.25,
) -> DataFrame:
    """Return rated drivers, flagging those with both a high trip count and a low average rating."""
    totals = compute_driver_totals(trips, drivers).select(
        "driver_code", "total_trips", "average_rating"
    )
    rated_drivers = materialize(totals.filter("average_rating IS NOT NULL"))
    thresholds = exact_quantiles(
        rated_drivers,
        {"total_trips": trips_quantile, "average_rating": rating_quantile},
    )
    trips_threshold = lit(thresholds["total_trips"]).cast("bigint")
    rating_threshold = lit(thresholds["average_rating"]).cast("double")
    return rated_drivers.withColumns(
        {
            "trips_threshold": trips_threshold,
            "rating_threshold": rating_threshold,
            "is_outlier": (col("total_trips") >= trips_threshold)
            & (col("average_rating") <= rating_threshold),
        }
    )


def driver_utilization(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the ratio of working drivers to currently active drivers per day, month and year."""
    fleet_size = (
        drivers.filter("driver_status = 'ACTIVE'")
        .agg(count_distinct("driver_id"))
        .scalar()
    )
    driver_days = completed(trips).select("driver_id", "trip_date").distinct()
    return (
        driver_days.select(explode_periods("trip_date", GRAINS), "driver_id")
        .groupBy("grain", "period_start")
        .agg(count_distinct("driver_id").alias("drivers_in_period"))
        .withColumn("active_drivers", fleet_size)
        .withColumn("utilization", ratio("drivers_in_period", "active_drivers"))
    )


def approx_active_counts(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct driver and customer counts per day, month and year.

    Daily HyperLogLog sketches are merged into months and years, so only sketches are shuffled.
    The default precision has a standard error of 0.8%.
    """
    roles = ("driver", "customer")
    sketches = [hll_sketch_agg(f"{role}_id", precision).alias(role) for role in roles]
    estimates = [
        hll_sketch_estimate(hll_union_agg(r)).alias(f"approx_{r}s") for r in roles
    ]
    return (
        completed(trips)
        .groupBy("trip_date")
        .agg(count("*").alias("trips"), *sketches)
        .select(explode_periods("trip_date", GRAINS), "trips", *roles)
        .groupBy("grain", "period_start")
        .agg(F.sum("trips").alias("trip_count"), *estimates)
    )


def underutilized_hours(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute hourly utilization of working drivers per city, flagging hours below half the mean.

    Each driver-day is first aggregated into a bitmask with one bit set per hour with a pickup.
    """
    hourly_sums_sql = ", ".join(
        f"sum(getbit(busy_hours, {hour}))" for hour in range(24)
    )
    return (
        with_pickup_city(completed(trips), locations)
        .groupBy("city", "driver_id", "trip_date")
        .agg(expr("bit_or(shiftleft(1, CAST(pickup_hour AS int))) AS busy_hours"))
        .groupBy("city")
        .agg(
            count("*").alias("working_driver_days"),
            F.sum(bit_count("busy_hours")).alias("busy_total"),
            expr(f"array({hourly_sums_sql}) AS busy"),
        )
        .select("*", posexplode("busy").alias("hour", "busy_driver_days"))
        .selectExpr(
            "city",
            "CAST(hour AS bigint) AS pickup_hour",
            "working_driver_days",
            "busy_driver_days",
            "busy_driver_days / working_driver_days AS utilization",
            "2 * 24 * busy_driver_days < busy_total AS is_underutilized",
        )
    )


def rating_by_vehicle_and_zone(
    trips: DataFrame, drivers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate driver ratings by vehicle make and model, and by pickup city and zone.

    Ratings are pre-aggregated per driver and per location in one pass, before the dimension joins.
    """
    keys = ["driver_id", "pickup_location_id"]
    rating_totals = (
        completed(trips)
        .filter("driver_rating IS NOT NULL")
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            count("*").alias("trips"),
            F.sum("driver_rating").alias("ratings"),
            count_if(col("driver_rating") <= LOW_RATING).alias("low"),
        )
    )
    vehicle_label = _rating_group("vehicle", "vehicle_make", "vehicle_model")
    vehicles = deduplicate_by_driver_id(drivers).select("driver_id", vehicle_label)
    zone_label = _rating_group("zone", "city", "zone_name")
    zones = locations.select(col("location_id").alias("pickup_location_id"), zone_label)
    return (
        lookup_join(
            rating_totals.join(vehicles, "driver_id", "left"),
            zones,
            ["pickup_location_id"],
        )
        .withColumn("label", coalesce("vehicle", "zone"))
        .filter("label IS NOT NULL")
        .groupBy("label.factor", "label.group_name", "label.member_name")
        .agg(
            F.sum("trips").alias("rated_trips"),
            ratio(F.sum("ratings"), F.sum("trips")).alias("average_rating"),
            ratio(F.sum("low"), F.sum("trips")).alias("low_share"),
        )
    )


def _rating_group(factor: str, group_column: str, member_column: str) -> Column:
    return struct(
        lit(factor).alias("factor"),
        col(group_column).alias("group_name"),
        col(member_column).alias("member_name"),
    ).alias(factor)
