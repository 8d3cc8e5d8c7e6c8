"""Reports on customer lifetime value, usage patterns and churn risk."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    lit,
    row_number,
    when,
)

from farelake.functions.numbers import MONEY, money_sum, ratio
from farelake.functions.times import period_start
from farelake.gold import marts
from farelake.operators.joins import lookup_join
from farelake.silver.entities import completed


def customer_lifetime_value(trips: DataFrame) -> DataFrame:
    """Return each customer's monthly revenue and lifetime value.

    The window runs over monthly aggregates, so high-volume customers do not cause partition skew.
    """
    customer_window = Window.partitionBy("customer_id")
    return (
        completed(trips)
        .groupBy("customer_id", period_start("trip_date", "month").alias("month_start"))
        .agg(count("*").alias("rides"), money_sum("total_amount").alias("revenue"))
        .withColumn(
            "lifetime_value", F.sum("revenue").over(customer_window).cast(MONEY)
        )
        .withColumn("lifetime_share", ratio("revenue", "lifetime_value"))
    )


def payment_usage(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Return payment method usage per customer, flagging the most used method as preferred."""
    usage_window = Window.partitionBy("customer_id").orderBy(
        desc("usage_count"), "payment_method"
    )
    usage = marts.payment_usage(trips, payments)
    return usage.withColumn("is_preferred", row_number().over(usage_window) == 1)


def clv_segments(trips: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, rides and revenue by CLV segment, with customer and revenue shares."""
    global_window = Window.partitionBy()
    return (
        marts.compute_customer_totals(trips, customers)
        .groupBy("clv_segment")
        .agg(
            count("*").alias("customer_count"),
            F.sum("total_rides").alias("total_rides"),
            money_sum("lifetime_value").alias("revenue"),
        )
        .withColumns(
            {
                "customer_share": ratio(
                    "customer_count", F.sum("customer_count").over(global_window)
                ),
                "revenue_share": ratio("revenue", F.sum("revenue").over(global_window)),
            }
        )
    )


def ride_frequency_histogram(
    trips: DataFrame, customers: DataFrame, bucket_width: int = 1
) -> DataFrame:
    """Return the count and share of customers in each rides-per-month bucket."""
    bucket_start = (
        floor(col("ride_frequency_per_month") / bucket_width).cast("bigint")
        * bucket_width
    )
    total_customers = F.sum("customer_count").over(Window.partitionBy())
    return (
        marts.compute_customer_totals(trips, customers)
        .groupBy(bucket_start.alias("bucket_start"))
        .agg(count("*").alias("customer_count"))
        .withColumn("customer_share", ratio("customer_count", total_customers))
    )


def churn_risk(
    trips: DataFrame, customers: DataFrame, as_of: date, max_inactive_days: int = 30
) -> DataFrame:
    """Return high-value customers, flagging those inactive for more than ``max_inactive_days``.

    Trips dated after ``as_of`` count towards lifetime value but not towards the last ride date.
    """
    trip_date = col("trip_date")
    high_value_customers = (
        completed(trips)
        .groupBy("customer_id")
        .agg(
            money_sum("total_amount").alias("lifetime_value"),
            F.max(when(trip_date <= as_of, trip_date)).alias("last_ride_date"),
        )
        .filter(col("lifetime_value") >= marts.SEGMENT_THRESHOLDS["High Value"])
    )
    days_since_ride = datediff(lit(as_of), "last_ride_date").cast("bigint")
    return lookup_join(
        customers, high_value_customers, ["customer_id"], "inner"
    ).select(
        "customer_code",
        "customer_id",
        "loyalty_tier",
        "lifetime_value",
        "last_ride_date",
        days_since_ride.alias("days_since_ride"),
        coalesce(days_since_ride > max_inactive_days, lit(True)).alias("at_risk"),
    )
