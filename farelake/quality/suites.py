"""Data quality rule suites: the standard rules and those derived from the source schema."""

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from farelake import defaults
from farelake.functions.fares import sum_fare_components
from farelake.functions.numbers import MONEY
from farelake.operators.joins import lookup_join
from farelake.quality.rules import (
    WARNING,
    Rule,
    accepted_values_check,
    date_validity_check,
    duplicate_check,
    length_check,
    null_check,
    range_check,
    referential_check,
)
from farelake.silver.tables import SilverReader
from farelake.sources.schemas import REQUIRED, SOURCE_TABLES, SourceTable

# Upper bounds of a plausible trip.
MAX_FARE = 1000
MAX_DISTANCE_MILES = 500

_BUSINESS_START = datetime.combine(defaults.FIRST_BUSINESS_DAY, time.min)


def single_trip_rules(read_silver: SilverReader, as_of: datetime) -> list[Rule]:
    """Return the standard row-level rules, which validate each trip independently of the others."""
    return [
        *map(null_check, ("trip_id", "driver_id", "customer_id")),
        range_check("fare_amount", 0, MAX_FARE),
        range_check("trip_distance_miles", 0, MAX_DISTANCE_MILES),
        date_validity_check("pickup_datetime", _BUSINESS_START, as_of),
        referential_check("driver_id", _select_ids(read_silver, "drivers")),
        referential_check("customer_id", _select_ids(read_silver, "customers")),
    ]


def trip_rules(
    read_silver: SilverReader, as_of: datetime, unique_within: Sequence[str] = ()
) -> list[Rule]:
    """Return the nine standard trip rules: the duplicate check and the row-level rules."""
    return [
        duplicate_check("trip_code", within=unique_within),
        *single_trip_rules(read_silver, as_of),
    ]


def silver_rules(read_silver: SilverReader, as_of: datetime) -> dict[str, list[Rule]]:
    """Return the standard rules for each entity's Silver table."""
    return {
        "trips": trip_rules(read_silver, as_of),
        "payments": [
            duplicate_check("payment_id"),
            date_validity_check("processed_datetime", _BUSINESS_START, as_of),
            referential_check("trip_id", _select_ids(read_silver, "trips")),
        ],
        "drivers": [
            *map(duplicate_check, ("driver_id", "license_number")),
            *foreign_key_rules(SOURCE_TABLES["drivers"], read_silver),
        ],
        "customers": [
            duplicate_check("customer_id"),
            *foreign_key_rules(SOURCE_TABLES["customers"], read_silver),
        ],
        "locations": [
            range_check("latitude", -90, 90),
            range_check("longitude", -180, 180),
        ],
    }


def amount_rules(payments: DataFrame) -> list[Rule]:
    """Return rules that reconcile trip totals with fare components and successful payments.

    The payment rule applies only to completed trips.
    """
    paid_per_trip = (
        payments.filter("payment_status = 'SUCCESS'")
        .groupBy("trip_id")
        .agg(F.sum("amount").alias("_paid"))
    )
    total = col("total_amount")
    component_sum = sum_fare_components()
    paid = zeroifnull("_paid").cast(MONEY)
    return [
        Rule(
            "TotalMatchesParts",
            "Consistency",
            WARNING,
            component_sum != total,
            component_sum,
        ),
        Rule(
            "TotalMatchesPayments",
            "Consistency",
            WARNING,
            fails=(col("trip_status") == "COMPLETED") & (paid != total),
            observed=paid,
            prepare=lambda trips: lookup_join(trips, paid_per_trip, ["trip_id"]),
        ),
    ]


def required_and_length_rules(table: SourceTable) -> list[Rule]:
    """Return not-null and maximum-length checks as declared in the schema."""
    null_rules = [null_check(f.name) for f in table.fields if f.presence is REQUIRED]
    return null_rules + [
        length_check(f.name, f.max_length) for f in table.fields if f.max_length
    ]


def constraint_rules(table: SourceTable) -> list[Rule]:
    """Return accepted-value and numeric range checks as declared in the schema."""
    value_rules = [
        accepted_values_check(f.name, f.accepted) for f in table.fields if f.accepted
    ]
    bounded_fields = [
        f for f in table.fields if f.minimum is not None or f.maximum is not None
    ]
    return value_rules + [
        range_check(f.name, f.minimum, f.maximum) for f in bounded_fields
    ]


def uniqueness_rules(table: SourceTable) -> list[Rule]:
    """Return duplicate checks for the declared unique columns. Values may repeat across loads."""
    return [
        duplicate_check(f.name, within=["load_date"]) for f in table.fields if f.unique
    ]


def foreign_key_rules(table: SourceTable, read_silver: SilverReader) -> list[Rule]:
    """Return referential integrity checks for the declared foreign keys; null keys pass."""
    return [
        referential_check(column, _select_ids(read_silver, parent), allow_null=True)
        for column, parent in table.foreign_keys.items()
    ]


def _select_ids(read_silver: SilverReader, table_name: str) -> DataFrame:
    return read_silver(table_name).select(SOURCE_TABLES[table_name].id_column)
