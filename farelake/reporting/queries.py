"""Report queries over a directory of raw extracts. They cleanse on read and persist no tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.defaults import RUN_DATE
from farelake.reporting import customers, fleet, places, revenue
from farelake.silver.tables import make_cleansing_reader


def _load_silver_tables(
    spark: SparkSession, source_dir: str, *table_names: str
) -> list[DataFrame]:
    return list(map(make_cleansing_reader(spark, source_dir), table_names))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the summary KPIs: revenue, trips, average fare and rating, and cancellation rate."""
    return revenue.kpi_summary(*_load_silver_tables(spark, source_dir, "trips"))


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily revenue with month-to-date totals."""
    return revenue.revenue_trend(*_load_silver_tables(spark, source_dir, "trips"))


def revenue_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare daily and monthly revenue year over year."""
    return revenue.revenue_yoy(*_load_silver_tables(spark, source_dir, "trips"))


def hour_weekday_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by day of week and pickup hour, as a dense grid for the heatmap."""
    return revenue.hour_weekday_heatmap(
        *_load_silver_tables(spark, source_dir, "trips")
    )


def star_measures_by_slice(
    spark: SparkSession, source_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Precompute the report measures for every quarter, city and loyalty tier filter."""
    tables = _load_silver_tables(
        spark, source_dir, "trips", "drivers", "customers", "locations"
    )
    return revenue.measures_by_slice(*tables, as_of)


def revenue_by_zone_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue per pickup location, with coordinates for the map."""
    return places.revenue_by_zone_map(
        *_load_silver_tables(spark, source_dir, "trips", "locations")
    )


def zone_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate trips, revenue and duration by pickup and dropoff zone to identify top routes."""
    return places.zone_flows(
        *_load_silver_tables(spark, source_dir, "trips", "locations")
    )


def peak_hour_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank pickup hours by revenue within each city, since peak hours vary by city."""
    return places.peak_hour_flag(
        *_load_silver_tables(spark, source_dir, "trips", "locations")
    )


def cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cancellation rate and no-show count per city and month."""
    return places.cancellation_rate(
        *_load_silver_tables(spark, source_dir, "trips", "locations")
    )


def supply_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return requests per driver-day by zone and hour of day to identify driver shortages."""
    return places.supply_demand(
        *_load_silver_tables(spark, source_dir, "trips", "locations")
    )


def approx_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate trip amount percentiles per city, for setting range check thresholds."""
    return places.approx_amount_percentiles(
        *_load_silver_tables(spark, source_dir, "trips", "locations")
    )


def top_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten drivers with the highest revenue."""
    return fleet.top_drivers(
        *_load_silver_tables(spark, source_dir, "trips", "drivers")
    )


def driver_rank_by_home_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank drivers by revenue within their home city."""
    tables = _load_silver_tables(spark, source_dir, "trips", "drivers", "locations")
    return fleet.driver_rank_by_home_city(*tables)


def driver_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return trip count and rating per driver, flagging high-volume drivers with low ratings."""
    return fleet.driver_outliers(
        *_load_silver_tables(spark, source_dir, "trips", "drivers")
    )


def driver_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active fleet utilization per day, month and year."""
    return fleet.driver_utilization(
        *_load_silver_tables(spark, source_dir, "trips", "drivers")
    )


def approx_active_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate active drivers and customers per period, for when exact counts are too expensive."""
    return fleet.approx_active_counts(*_load_silver_tables(spark, source_dir, "trips"))


def underutilized_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag hours with low utilization of working drivers in each city, to guide incentives."""
    return fleet.underutilized_hours(
        *_load_silver_tables(spark, source_dir, "trips", "locations")
    )


def rating_by_vehicle_and_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate driver ratings by vehicle type and by pickup zone, to support driver coaching."""
    tables = _load_silver_tables(spark, source_dir, "trips", "drivers", "locations")
    return fleet.rating_by_vehicle_and_zone(*tables)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's monthly revenue as a share of their lifetime value."""
    return customers.customer_lifetime_value(
        *_load_silver_tables(spark, source_dir, "trips")
    )


def payment_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment method usage per customer, which may differ from their stated preference."""
    return customers.payment_usage(
        *_load_silver_tables(spark, source_dir, "trips", "payments")
    )


def clv_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate customers, rides and revenue by customer lifetime value (CLV) segment."""
    return customers.clv_segments(
        *_load_silver_tables(spark, source_dir, "trips", "customers")
    )


def ride_frequency_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bucket customers by rides per month to distinguish occasional from frequent riders."""
    return customers.ride_frequency_histogram(
        *_load_silver_tables(spark, source_dir, "trips", "customers")
    )


def churn_risk(
    spark: SparkSession, source_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return high-value customers for retention campaigns, flagging those who are inactive."""
    return customers.churn_risk(
        *_load_silver_tables(spark, source_dir, "trips", "customers"), as_of
    )
