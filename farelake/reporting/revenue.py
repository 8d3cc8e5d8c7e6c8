"""Revenue measures over time. Unpartitioned windows here run on one row per calendar day."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    quarter,
    when,
    year,
)

from farelake.functions.numbers import MONEY, mean, money_sum, ratio
from farelake.functions.times import (
    date_key,
    iso_weekday,
    period_start,
    explode_periods,
)
from farelake.gold import star
from farelake.operators.joins import lookup_join
from farelake.reporting.places import UNKNOWN, with_pickup_city
from farelake.silver.entities import completed

# The report's filter dimensions, in the order of their bits in the ``slice_no`` bitmask.
SLICERS = ("quarter_label", "city", "loyalty_tier")


def kpi_summary(trips: DataFrame) -> DataFrame:
    """Return the KPIs as one row. All but the cancellation rate use only completed trips."""
    masked_trips = trips.selectExpr(
        "trip_status",
        *(
            f"IF(trip_status = 'COMPLETED', {name}, NULL) AS {name}"
            for name in ("total_amount", "customer_rating", "trip_date")
        ),
    )
    status = col("trip_status")
    total_trips = count_if(status == "COMPLETED")
    revenue = money_sum("total_amount")
    return masked_trips.agg(
        total_trips.alias("total_trips"),
        revenue.alias("total_revenue"),
        ratio(revenue, total_trips).alias("average_fare"),
        mean("customer_rating").alias("average_customer_rating"),
        ratio(revenue, count_distinct("trip_date")).alias("revenue_per_day"),
        ratio(count_if(status == "CANCELLED"), count("*")).alias("cancellation_rate"),
    )


def revenue_trend(trips: DataFrame) -> DataFrame:
    """Return daily and month-to-date revenue, and the change from the previous day with trips."""
    date_window = Window.orderBy("trip_date")
    month_window = Window.partitionBy(period_start("trip_date", "month")).orderBy(
        "trip_date"
    )
    return _daily_revenue(trips).withColumns(
        {
            "revenue_mtd": F.sum("revenue").over(month_window).cast(MONEY),
            "previous_date": F.lag("trip_date").over(date_window),
            "revenue_change": (
                col("revenue") - F.lag("revenue").over(date_window)
            ).cast(MONEY),
        }
    )


def revenue_yoy(trips: DataFrame) -> DataFrame:
    """Compare daily and monthly revenue year over year. 29 February is compared with the 28th."""
    grain_window = Window.partitionBy("grain").orderBy(date_key("period_start"))
    same_day, day_before = (
        F.max("revenue").over(grain_window.rangeBetween(-lag, -lag))
        for lag in (10000, 10001)
    )
    is_leap_day = date_key("period_start") % 10000 == 229
    return (
        _daily_revenue(trips)
        .select(explode_periods("trip_date", ["day", "month"]), "revenue")
        .groupBy("grain", "period_start")
        .agg(money_sum("revenue").alias("revenue"))
        .withColumn("prior_revenue", when(is_leap_day, day_before).otherwise(same_day))
        .withColumn(
            "yoy_ratio", ratio(col("revenue") - col("prior_revenue"), "prior_revenue")
        )
    )


def hour_weekday_heatmap(trips: DataFrame) -> DataFrame:
    """Return trip count and revenue for all 168 hours of the week, zero-filling empty hours."""
    completed_trips = completed(trips).select(
        iso_weekday("trip_date").alias("day_of_week"),
        "pickup_hour",
        "trip_date",
        "total_amount",
    )
    grid = trips.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "id DIV 24 + 1 AS day_of_week", "id % 24 AS pickup_hour"
    )
    return (
        completed_trips.unionByName(grid, allowMissingColumns=True)
        .groupBy("day_of_week", "pickup_hour")
        .agg(
            count("trip_date").alias("trip_count"),
            money_sum("total_amount").alias("revenue"),
        )
    )


def measures_by_slice(
    trips: DataFrame,
    drivers: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute the report measures for every combination of quarter, city and loyalty tier filters.

    Unfiltered dimensions are labelled ``ALL``. A plain cube with two distinct counts would expand
    each trip into 24 rows. To avoid that, trips are pre-aggregated to one row per day and one per
    driver in each cube cell before the rollup.
    """
    stacked_facts = _labelled_facts(
        trips, drivers, customers, locations, as_of
    ).selectExpr(
        *SLICERS,
        """stack(2,
            date_key, NULL, 1L, total_amount, customer_rating,
            NULL, driver_key, 0L, NULL, NULL) AS (day, driver, trips, revenue, rating)""",
    )
    distinct_columns = ["day", "driver"]
    sums = [F.sum(name).alias(name) for name in ("trips", "revenue", "rating")]
    subsets = [
        list(s) for size in range(len(SLICERS) + 1) for s in combinations(SLICERS, size)
    ]
    slice_no = sum(
        grouping(name) * 2**bit for bit, name in enumerate(reversed(SLICERS))
    )
    return (
        stacked_facts.groupBy(*SLICERS, *distinct_columns)
        .agg(*sums, count("rating").alias("ratings"))
        .groupingSets(
            [subset + distinct_columns for subset in subsets],
            *SLICERS,
            *distinct_columns,
        )
        .agg(
            *sums,
            F.sum("ratings").alias("ratings"),
            slice_no.cast("bigint").alias("slice_no"),
        )
        .fillna("ALL", list(SLICERS))
        .groupBy("slice_no", *SLICERS)
        .agg(
            F.sum("trips").alias("total_trips"),
            money_sum("revenue").alias("total_revenue"),
            ratio(F.sum("rating"), F.sum("ratings")).alias("average_customer_rating"),
            ratio(F.sum("revenue"), count("day")).alias("revenue_per_day"),
            count("driver").alias("distinct_drivers"),
        )
    )


def _labelled_facts(
    trips: DataFrame,
    drivers: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the fact columns that the measures need, with a label for each filter dimension."""
    day = star.valid_date_or_null(col("trip_date"), as_of)
    facts = completed(trips).select(
        col("driver_id").alias("driver_key"),
        date_key(day).alias("date_key"),
        concat(year(day), lit("-Q"), quarter(day)).alias("quarter_label"),
        "customer_id",
        "pickup_location_id",
        "total_amount",
        "customer_rating",
    )
    facts = star.nullify_unmatched_keys(facts, "driver_key", drivers, "driver_id")
    tiers = star.deduplicate_by_customer_id(customers).select(
        "customer_id", "loyalty_tier"
    )
    facts = lookup_join(facts, tiers, ["customer_id"])
    return with_pickup_city(facts, locations).fillna(UNKNOWN, list(SLICERS))


def _daily_revenue(trips: DataFrame) -> DataFrame:
    return (
        completed(trips)
        .groupBy("trip_date")
        .agg(count("*").alias("trip_count"), money_sum("total_amount").alias("revenue"))
    )
