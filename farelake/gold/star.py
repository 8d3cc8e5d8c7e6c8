"""Star schema for reporting tools. The dimensions exclude contact details."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    explode,
    expr,
    lit,
    make_date,
    monotonically_increasing_id,
    month,
    quarter,
    sequence,
    to_date,
    trunc,
    weekofyear,
    when,
    year,
)

from farelake import defaults
from farelake.functions.text import full_name
from farelake.functions.times import date_key, iso_weekday
from farelake.operators.dedup import latest_per_key
from farelake.operators.joins import flag_orphans
from farelake.silver.entities import completed

# Annual holidays as (month, day).
HOLIDAYS = ((1, 1), (5, 1), (12, 25))

# Silver entities referenced by the fact table.
DIMENSIONS = ("drivers", "customers", "locations")

FACT_MEASURES = (
    "trip_distance_miles",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "customer_rating",
    "driver_rating",
    "trip_duration_min",
)


def deduplicate_by_driver_id(drivers: DataFrame) -> DataFrame:
    """Keep the row with the highest ``driver_code`` for each ``driver_id``."""
    return latest_per_key(drivers, ["driver_id"], ["driver_code"])


def deduplicate_by_customer_id(customers: DataFrame) -> DataFrame:
    """Keep the row with the highest ``customer_code`` for each ``customer_id``."""
    return latest_per_key(customers, ["customer_id"], ["customer_code"])


def dim_driver(drivers: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the driver dimension: one row per driver ID, including those without trips."""
    deduped_df = deduplicate_by_driver_id(drivers)
    return nullify_unmatched_keys(
        deduped_df, "home_location_id", locations, "location_id"
    ).select(
        col("driver_id").alias("driver_key"),
        "driver_code",
        full_name().alias("full_name"),
        "driver_status",
        "vehicle_make",
        "vehicle_model",
        "hire_date",
        col("home_location_id").alias("home_location_key"),
    )


def dim_customer(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per customer ID, including those without trips."""
    deduped_df = deduplicate_by_customer_id(customers)
    return nullify_unmatched_keys(
        deduped_df, "home_location_id", locations, "location_id"
    ).select(
        col("customer_id").alias("customer_key"),
        "customer_code",
        full_name().alias("full_name"),
        "loyalty_tier",
        "signup_date",
        col("home_location_id").alias("home_location_key"),
    )


def dim_location(locations: DataFrame) -> DataFrame:
    """Build the location dimension: one row per location, for both pickup and dropoff keys."""
    return locations.selectExpr(
        "location_id AS location_key",
        "location_code",
        "zone_name",
        "borough",
        "city",
        "state_code",
        "latitude",
        "longitude",
    )


def dim_date(
    trips: DataFrame, as_of: date, holidays: Collection[tuple[int, int]] = HOLIDAYS
) -> DataFrame:
    """Build the date dimension, spanning full years from the first to the last valid pickup."""
    pickup_date = valid_date_or_null(to_date("pickup_datetime"), as_of)
    year_end = make_date(year(F.max(pickup_date)), lit(12), lit(31))
    date_range_df = trips.agg(
        sequence(trunc(F.min(pickup_date), "year"), year_end).alias("days")
    )
    day = col("calendar_date")
    return date_range_df.select(explode("days").alias("calendar_date")).select(
        date_key(day).alias("date_key"),
        day,
        year(day).cast("bigint").alias("year_no"),
        quarter(day).cast("bigint").alias("quarter_no"),
        month(day).cast("bigint").alias("month_no"),
        date_format(day, "MMMM").alias("month_name"),
        weekofyear(day).cast("bigint").alias("week_no"),
        iso_weekday(day).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        (iso_weekday(day) >= 6).alias("is_weekend"),
        (date_key(day) % 10000)
        .isin([m * 100 + d for m, d in holidays])
        .alias("is_holiday"),
    )


def fact_trips(
    trips: DataFrame,
    drivers: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    as_of: date,
    key_offset: int = 0,
) -> DataFrame:
    """Build the fact table: one row per completed trip, with unmatched foreign keys set to null.

    ``trip_key`` is a unique surrogate key that increases from ``key_offset``. Gaps are allowed
    to avoid a shuffle.
    """
    dimensions = {
        "driver": (drivers, "driver_id"),
        "customer": (customers, "customer_id"),
        "pickup_location": (locations, "location_id"),
        "dropoff_location": (locations, "location_id"),
    }
    fact_df = completed(trips).select(
        "trip_code",
        *(col(f"{role}_id").alias(f"{role}_key") for role in dimensions),
        date_key(valid_date_or_null(col("trip_date"), as_of)).alias("date_key"),
        *FACT_MEASURES,
        "trip_date",
    )
    resolved_df = fact_df
    for role, (dim_df, id_column) in dimensions.items():
        resolved_df = nullify_unmatched_keys(
            resolved_df, f"{role}_key", dim_df, id_column
        )
    surrogate_key = (monotonically_increasing_id() + key_offset).alias("trip_key")
    return resolved_df.select("trip_code", surrogate_key, *fact_df.columns[1:])


def valid_date_or_null(date_column: Column, as_of: date) -> Column:
    """Return the date, or null if it is before ``FIRST_BUSINESS_DAY`` or after ``as_of``."""
    return when(date_column.between(defaults.FIRST_BUSINESS_DAY, as_of), date_column)


def nullify_unmatched_keys(
    df: DataFrame, foreign_key: str, dim_df: DataFrame, id_column: str
) -> DataFrame:
    """Set ``foreign_key`` to null where it has no match in the dimension."""
    flagged_df = flag_orphans(df, foreign_key, dim_df.select(id_column), "_orphan")
    return flagged_df.withColumn(
        foreign_key, expr(f"IF(_orphan, NULL, {foreign_key})")
    ).drop("_orphan")
