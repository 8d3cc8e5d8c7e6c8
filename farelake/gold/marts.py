"""Transformations that build the four marts from Silver tables, using completed trips only.

Trips are aggregated before joining to dimensions to avoid data skew: a customer or zone with a
third of all trips enters each join as a single row.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    greatest,
    lit,
    min_by,
    struct,
)

from farelake.functions.numbers import bucketize, mean, money_sum, rounded_ratio
from farelake.operators.joins import lookup_join
from farelake.operators.ranking import with_ranks
from farelake.operators.sizing import materialize_for_stats, materialize_for_reuse
from farelake.silver.entities import completed

# Minimum lifetime value for each customer segment.
SEGMENT_THRESHOLDS = {"High Value": 1000, "Mid Value": 300}
LOWEST_SEGMENT = "Low Value"

# Rank cutoffs (inclusive) for peak hours and zones.
PEAK_HOURS = 3
PEAK_ZONES = 5


def compute_driver_totals(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute trip count, revenue, rating and active days for each driver with a completed trip."""
    return _join_driver_attributes(_aggregate_trips_by_driver(trips), drivers)


def build_driver_performance(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Build the driver mart: totals per driver, ranked by revenue overall and within status."""
    return build_driver_mart(_aggregate_trips_by_driver(trips), drivers)


def build_driver_mart(totals: DataFrame, drivers: DataFrame) -> DataFrame:
    """Build the driver mart from pre-aggregated totals per driver ID."""
    rank_partitions = {
        "revenue_rank_overall": [],
        "revenue_rank_within_status": ["driver_status"],
    }
    return with_ranks(
        materialize_for_stats(_join_driver_attributes(totals, drivers)),
        "total_revenue",
        rank_partitions,
    )


def compute_customer_totals(trips: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute ride count, lifetime value, rides per 30 days and segment per customer with rides."""
    return _join_customer_attributes(_aggregate_trips_by_customer(trips), customers)


def payment_usage(
    trips: DataFrame, payments: DataFrame, statuses: Collection[str] | None = None
) -> DataFrame:
    """Compute payment count and amount per customer and method, across all statuses by default.

    Payments are pre-aggregated by trip and method to avoid a many-to-many join explosion on
    duplicate IDs. Trip IDs are nearly unique, so there is no extra scan to detect hot keys:
    adaptive query execution detects skew from the join's shuffle statistics and splits the partition.
    """
    if statuses is not None:
        payments = payments.filter(col("payment_status").isin(*statuses))
    payments_per_trip = payments.groupBy("trip_id", "payment_method").agg(
        count("*").alias("payments"), F.sum("amount").alias("amount")
    )
    completed_trips = completed(trips).select("trip_id", "customer_id")
    return (
        completed_trips.join(payments_per_trip, "trip_id")
        .groupBy("customer_id", "payment_method")
        .agg(
            F.sum("payments").alias("usage_count"), money_sum("amount").alias("amount")
        )
    )


def build_customer_behavior(
    trips: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the customer mart: each customer's totals and most frequently used payment method."""
    trip_cols = ["trip_status", "trip_date", "total_amount", "trip_distance_miles"]
    trips = materialize_for_reuse(
        completed(trips).select("trip_id", "customer_id", *trip_cols)
    )
    return build_customer_mart(
        _aggregate_trips_by_customer(trips), payment_usage(trips, payments), customers
    )


def build_customer_mart(
    totals: DataFrame, usage: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the customer mart from pre-aggregated totals and payment usage per customer ID."""
    top_method = min_by("payment_method", struct(-col("usage_count"), "payment_method"))
    method_col = "actual_preferred_payment_method"
    preferred_df = usage.groupBy("customer_id").agg(top_method.alias(method_col))
    return _join_customer_attributes(
        totals.join(preferred_df, "customer_id", "left"), customers, method_col
    )


def build_peak_hours(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Build the hour mart: demand and fleet utilisation per hour of day, ranked by revenue."""
    by_hour = completed(trips).groupBy("pickup_hour")
    totals = by_hour.agg(
        count("*").alias("trip_count"),
        money_sum("total_amount").alias("revenue"),
        count_distinct("driver_id").alias("distinct_drivers_active"),
    )
    return build_hour_mart(totals, drivers)


def build_hour_mart(totals: DataFrame, drivers: DataFrame) -> DataFrame:
    """Build the hour mart from pre-aggregated totals per hour."""
    fleet_size = drivers.filter("driver_status = 'ACTIVE'").agg(count("*")).scalar()
    rank = F.rank().over(Window.orderBy(desc("revenue"))).cast("bigint")
    return totals.withColumns(
        {
            "driver_utilization_pct": rounded_ratio(
                col("distinct_drivers_active") * 100, fleet_size
            ),
            "revenue_rank": rank,
            "is_peak_hour": rank <= PEAK_HOURS,
        }
    )


def compute_pickup_totals(trips: DataFrame) -> DataFrame:
    """Compute completed trip count and revenue per pickup ``location_id``."""
    return (
        completed(trips)
        .groupBy(col("pickup_location_id").alias("location_id"))
        .agg(count("*").alias("trip_count"), money_sum("total_amount").alias("revenue"))
    )


def build_peak_zones(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the zone mart: pickup count and revenue per zone, ranked by pickup count."""
    return zone_mart(compute_pickup_totals(trips), locations)


def zone_mart(totals: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the zone mart from pre-aggregated totals per pickup location."""
    zone_lookup = locations.select("location_id", "zone_name", "city")
    zone_totals = (
        lookup_join(totals, zone_lookup, ["location_id"], "inner")
        .groupBy("zone_name", "city")
        .agg(
            F.sum("trip_count").alias("pickup_count"),
            money_sum("revenue").alias("zone_revenue"),
        )
    )
    ranked_df = with_ranks(
        materialize_for_stats(zone_totals), "pickup_count", {"zone_rank": []}
    )
    return ranked_df.withColumn("is_peak_zone", col("zone_rank") <= PEAK_ZONES)


def _aggregate_trips_by_driver(trips: DataFrame) -> DataFrame:
    return (
        completed(trips)
        .groupBy("driver_id")
        .agg(
            count("*").alias("total_trips"),
            money_sum("total_amount").alias("total_revenue"),
            mean("driver_rating").alias("average_rating"),
            mean("trip_distance_miles").alias("avg_trip_distance"),
            count_distinct("trip_date").alias("active_days"),
            F.min("trip_date").alias("first_trip_date"),
            F.max("trip_date").alias("last_trip_date"),
        )
    )


def _join_driver_attributes(totals: DataFrame, drivers: DataFrame) -> DataFrame:
    attributes = drivers.select(
        "driver_code",
        "driver_id",
        "first_name",
        "last_name",
        "driver_status",
        "home_location_id",
    )
    return lookup_join(attributes, totals, ["driver_id"], "inner").select(
        *attributes.columns,
        *totals.columns[1:],
        rounded_ratio("total_revenue", "active_days").alias("revenue_per_day"),
    )


def _aggregate_trips_by_customer(trips: DataFrame) -> DataFrame:
    return (
        completed(trips)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_rides"),
            money_sum("total_amount").alias("lifetime_value"),
            mean("trip_distance_miles").alias("avg_trip_distance"),
            F.min("trip_date").alias("first_ride_date"),
            F.max("trip_date").alias("last_ride_date"),
            count_distinct("trip_date").alias("active_days"),
        )
    )


def _join_customer_attributes(
    totals: DataFrame, customers: DataFrame, *extra_cols: str
) -> DataFrame:
    attribute_cols = [
        "customer_code",
        "customer_id",
        "first_name",
        "last_name",
        "loyalty_tier",
    ]
    days_as_customer = greatest(datediff("last_ride_date", "first_ride_date"), lit(1))
    rides_per_month = rounded_ratio(col("total_rides") * 30, days_as_customer)
    return lookup_join(
        customers.select(attribute_cols), totals, ["customer_id"], "inner"
    ).select(
        *attribute_cols,
        *totals.drop("customer_id", *extra_cols).columns,
        rides_per_month.alias("ride_frequency_per_month"),
        *extra_cols,
        bucketize("lifetime_value", SEGMENT_THRESHOLDS, LOWEST_SEGMENT).alias(
            "clv_segment"
        ),
    )
