"""Synthetic extracts of any size, for running the jobs without a real source system.

Values are derived from a hash of the row id, so generation is deterministic, can run in any
number of tasks, and preserves referential integrity without joins.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    date_sub,
    format_string,
    lit,
    make_dt_interval,
    pmod,
    when,
    xxhash64,
    year,
)

from farelake.sources.schemas import SOURCE_TABLES

TRIPS_PER_DRIVER = 80
TRIPS_PER_CUSTOMER = 12
LOCATIONS = 48

CITIES = ("Alderport", "Brightmoor", "Coldharbour", "Dunmere")
STATES = ("XN", "XS", "XE", "XW")
DISTRICTS = ("Old Town", "Riverside", "Airport")
FIRST_NAMES = ("Ada", "Bo", "Cyrus", "Dee", "Emeka", "Farah", "Gil", "Hana")
LAST_NAMES = ("Ashby", "Brandt", "Costa", "Devi", "Eze", "Fujita", "Novak")
VEHICLE_MAKES = ("Arden", "Boreal", "Corvo")
VEHICLE_MODELS = ("City", "Estate", "Van")


def generate_sample_tables(
    spark: SparkSession, trips: int, last_load: date, days: int = 30
) -> dict[str, DataFrame]:
    """Generate the five source tables, with valid trips over the ``days`` before ``last_load``."""
    row_counts = {
        "locations": LOCATIONS,
        "drivers": trips // TRIPS_PER_DRIVER + 1,
        "customers": trips // TRIPS_PER_CUSTOMER + 1,
        "trips": trips,
        "payments": trips,
    }
    start_ts = lit(last_load - timedelta(days=days + 1)).cast("timestamp_ntz")
    trip_exprs = _trip_columns(row_counts, start_ts, days)
    table_exprs = {
        "locations": _location_columns(),
        "drivers": _driver_columns(start_ts),
        "customers": _customer_columns(start_ts),
        "trips": trip_exprs,
        "payments": _payment_columns(trip_exprs),
    }
    return {
        name: _generate_table(spark, name, count, table_exprs[name], start_ts)
        for name, count in row_counts.items()
    }


def _generate_table(
    spark: SparkSession,
    name: str,
    row_count: int,
    exprs: Mapping[str, Column],
    start_ts: Column,
) -> DataFrame:
    source_table = SOURCE_TABLES[name]
    modified_ts = exprs.get("modified_date", start_ts)
    columns = {
        source_table.id_column: col("id"),
        source_table.code_column: format_string(f"{name[0].upper()}-%09d", "id"),
        "created_date": modified_ts,
        "modified_date": modified_ts,
        "load_date": date_add(modified_ts, 1),
        **exprs,
    }
    typed_columns = (
        columns[field.name].cast(field.type).alias(field.name)
        for field in source_table.fields
    )
    return spark.range(1, row_count + 1).select(*typed_columns)


def _location_columns() -> dict[str, Column]:
    district = _seeded_choice("district", DISTRICTS)
    city_index = _seeded_int("city", len(CITIES))
    return {
        "zone_name": concat_ws(" ", district, "id"),
        "borough": district,
        "city": lit(list(CITIES))[city_index],
        "state_code": lit(list(STATES))[city_index],
        "latitude": 40 + city_index + _seeded_int("north", 1000) / 10_000,
        "longitude": -30 - city_index + _seeded_int("east", 1000) / 10_000,
        "is_active": lit(True),
    }


def _person_columns(role: str) -> dict[str, Column]:
    return {
        "first_name": _seeded_choice(f"{role} first name", FIRST_NAMES),
        "last_name": _seeded_choice(f"{role} last name", LAST_NAMES),
        "email": format_string(f"{role}%d@example.com", "id"),
        "phone": format_string("555-01%02d", _seeded_int(f"{role} phone", 100)),
        "home_location_id": 1 + _seeded_int(f"{role} home", LOCATIONS),
    }


def _driver_columns(start_ts: Column) -> dict[str, Column]:
    return {
        **_person_columns("driver"),
        "license_number": format_string("LIC-%06d", col("id") % 1_000_000),
        "vehicle_make": _seeded_choice("make", VEHICLE_MAKES),
        "vehicle_model": _seeded_choice("model", VEHICLE_MODELS),
        "vehicle_year": year(start_ts) - _seeded_int("age", 10),
        "hire_date": date_sub(start_ts, _seeded_int("hired", 1000)),
        "driver_status": _seeded_weighted_choice(
            "status", {"Active": 17, "Inactive": 2, "Suspended": 1}
        ),
    }


def _customer_columns(start_ts: Column) -> dict[str, Column]:
    return {
        **_person_columns("customer"),
        "signup_date": date_sub(start_ts, _seeded_int("signup", 1000)),
        "preferred_payment_method": _seeded_choice(
            "preference", ("Card", "Wallet", "Cash")
        ),
        "loyalty_tier": _seeded_weighted_choice(
            "tier", {"Standard": 12, "Silver": 4, "Gold": 3, "Platinum": 1}
        ),
    }


def _trip_columns(
    row_counts: Mapping[str, int], start_ts: Column, days: int
) -> dict[str, Column]:
    duration_minutes = 4 + _seeded_int("minutes", 50)
    request_ts = start_ts + make_dt_interval(
        mins=_seeded_int("requested", days * 24 * 60)
    )
    pickup_ts = request_ts + make_dt_interval(mins=2 + _seeded_int("wait", 10))
    dropoff_ts = pickup_ts + make_dt_interval(mins=duration_minutes)
    fare = (3 + duration_minutes).cast("decimal(10,2)")
    tip = _seeded_int("tip", 6)
    tax = fare / 10
    return {
        "driver_id": 1 + _seeded_int("driver", row_counts["drivers"]),
        "customer_id": 1 + _seeded_int("customer", row_counts["customers"]),
        "pickup_location_id": 1 + _seeded_int("from", LOCATIONS),
        "dropoff_location_id": 1 + _seeded_int("to", LOCATIONS),
        "request_datetime": request_ts,
        "pickup_datetime": pickup_ts,
        "dropoff_datetime": dropoff_ts,
        "trip_distance_miles": duration_minutes * (20 + _seeded_int("speed", 30)) / 100,
        "trip_duration_min": duration_minutes,
        "fare_amount": fare,
        "tip_amount": tip,
        "tax_amount": tax,
        "total_amount": fare + tip + tax,
        "trip_status": _seeded_weighted_choice(
            "outcome", {"Completed": 45, "Cancelled": 4, "NoShow": 1}
        ),
        "customer_rating": 5 - _seeded_int("customer rating", 5) / 2,
        "driver_rating": 5 - _seeded_int("driver rating", 5) / 2,
        "modified_date": dropoff_ts,
    }


def _payment_columns(trip_exprs: Mapping[str, Column]) -> dict[str, Column]:
    """Build the payment columns. Each payment references the trip with the same id."""
    is_completed = trip_exprs["trip_status"] == "Completed"
    return {
        "trip_id": col("id"),
        "payment_method": _seeded_weighted_choice(
            "method", {"Card": 5, "Wallet": 3, "Cash": 1, "Corporate": 1}
        ),
        "payment_status": when(is_completed, "Success").otherwise("Refunded"),
        "amount": trip_exprs["total_amount"],
        "processed_datetime": trip_exprs["dropoff_datetime"],
        "gateway_reference": F.hex(xxhash64("id")),
        "modified_date": trip_exprs["dropoff_datetime"],
    }


def _seeded_int(seed: str, upper_bound: int) -> Column:
    """Return an integer in ``[0, upper_bound)`` that depends only on the row id and ``seed``."""
    return pmod(xxhash64("id", lit(seed)), lit(upper_bound)).cast("int")


def _seeded_choice(seed: str, choices: Sequence[str]) -> Column:
    return lit(list(choices))[_seeded_int(seed, len(choices))]


def _seeded_weighted_choice(seed: str, weights: Mapping[str, int]) -> Column:
    return _seeded_choice(
        seed, [choice for choice, weight in weights.items() for _ in range(weight)]
    )
