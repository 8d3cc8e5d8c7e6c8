"""Cleansing rules for the five business entities.

Each entity is deduplicated to the latest row per business key, which is then repaired or rejected
with a reason. There is no fallback to an older row when the latest is rejected, because the older
row no longer reflects the source.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, hour, lit, to_date, when

from farelake.functions.fares import sum_fare_components
from farelake.functions.numbers import clip_lower, null_below
from farelake.functions.text import lower_case, title_case, upper_case
from farelake.functions.times import period_start, seconds_between
from farelake.operators.dedup import latest_per_key
from farelake.sources import schemas

LICENSE_PATTERN = r"\ALIC-[0-9]{6}\z"

# Default values for filling nulls.
DRIVER_DEFAULTS = {"vehicle_make": "UNKNOWN", "vehicle_model": "UNKNOWN"}
CUSTOMER_DEFAULTS = {
    "preferred_payment_method": "Unspecified",
    "loyalty_tier": "Standard",
}


@dataclass(frozen=True)
class Entity:
    """Rules for transforming a source table into a Silver table.

    ``rejections`` maps each reject reason to a SQL predicate on the raw row; the first match is
    reported. ``recoded_ids`` means the source may change an id's code (its business key), so rows
    are deduplicated by id first, then by code. ``period`` names a time column and a grain; the
    start of that period is stored in the ``partition_by`` column.
    """

    source: schemas.SourceTable
    repair: Callable[[DataFrame], DataFrame]
    rejections: Mapping[str, str] = field(default_factory=dict)
    recoded_ids: bool = False
    partition_by: str | None = None
    period: tuple[str, str] | None = None

    @property
    def name(self) -> str:
        return self.source.name

    @property
    def table_name(self) -> str:
        return f"silver_{self.name}"

    @property
    def keys(self) -> list[str]:
        return [self.source.code_column]

    @property
    def order_by(self) -> list[str]:
        """Sort columns for deduplication. Rows that tie on all of them are exact duplicates."""
        return ["modified_date", "load_date", self.source.id_column]

    def latest_per_id(self, raw: DataFrame) -> DataFrame:
        """Return the latest raw row for each source id."""
        return latest_per_key(raw, [self.source.id_column], self.order_by)

    def reject_reason(self) -> Column:
        """Return a column with the first matching reject reason, or null for valid rows."""
        reasons = (when(expr(rule), reason) for reason, rule in self.rejections.items())
        return coalesce(*reasons, lit(None).cast("string"))

    def candidates(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows to consider when deduplicating by business key."""
        return self.latest_per_id(raw) if self.recoded_ids else raw

    def latest(self, raw: DataFrame) -> DataFrame:
        """Return the latest raw row for each business key."""
        return latest_per_key(self.candidates(raw), self.keys, self.order_by)

    def cleanse(self, raw: DataFrame) -> DataFrame:
        """Deduplicate, validate and repair raw rows to produce Silver rows."""
        return self.repair(self.latest(raw).filter(self.reject_reason().isNull()))

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return the latest raw rows that ``cleanse`` rejects."""
        return self.latest(raw).filter(self.reject_reason().isNotNull())

    def with_partition(self, rows: DataFrame) -> DataFrame:
        """Add the partition column, unless it is one of the business columns."""
        if self.period is None:
            return rows
        return rows.withColumn(self.partition_by, period_start(*self.period))


def repair_trips(rows: DataFrame) -> DataFrame:
    """Nullify invalid dropoff times and fares, clip distances at 0 and derive the time columns.

    ``total_amount`` is left unchanged, since it is what the customer was charged.
    """
    elapsed_minutes = seconds_between("pickup_datetime", "dropoff_datetime") / 60
    return rows.withColumns(
        {
            "dropoff_datetime": null_below("dropoff_datetime", col("pickup_datetime")),
            "fare_amount": null_below("fare_amount", 0),
            "trip_distance_miles": clip_lower(
                "trip_distance_miles", lit(0).cast("decimal(8,2)")
            ),
            "trip_status": upper_case("trip_status"),
            "trip_date": to_date("pickup_datetime"),
            "pickup_hour": hour("pickup_datetime").cast("bigint"),
        }
    ).withColumn(
        "trip_duration_min_calc", coalesce(elapsed_minutes, "trip_duration_min")
    )


def repair_payments(rows: DataFrame) -> DataFrame:
    """Standardise payment method and status."""
    columns = ("payment_method", "payment_status")
    return rows.withColumns({name: upper_case(name) for name in columns})


def repair_drivers(rows: DataFrame) -> DataFrame:
    """Standardise names, email and status, and fill null vehicle makes and models."""
    standardised = {**_person_columns(), "driver_status": upper_case("driver_status")}
    return rows.withColumns(standardised).fillna(DRIVER_DEFAULTS)


def repair_customers(rows: DataFrame) -> DataFrame:
    """Standardise names and email, and fill null loyalty tiers and payment preferences."""
    return rows.withColumns(_person_columns()).fillna(CUSTOMER_DEFAULTS)


def repair_locations(rows: DataFrame) -> DataFrame:
    """Standardise zone name, city and state code."""
    return rows.withColumns(
        {
            "zone_name": title_case("zone_name"),
            "city": title_case("city"),
            "state_code": upper_case("state_code"),
        }
    )


def _person_columns() -> dict[str, Column]:
    return {
        "first_name": title_case("first_name"),
        "last_name": title_case("last_name"),
        "email": lower_case("email"),
    }


def completed(trips: DataFrame) -> DataFrame:
    """Filter Silver trips to the completed, revenue-generating ones."""
    return trips.filter("trip_status = 'COMPLETED'")


TRIPS = Entity(
    schemas.TRIPS,
    repair_trips,
    {"missing_driver": "driver_id IS NULL", "missing_customer": "customer_id IS NULL"},
    partition_by="trip_date",
)
PAYMENTS = Entity(
    schemas.PAYMENTS,
    repair_payments,
    {"missing_amount": "amount IS NULL", "negative_amount": "amount < 0"},
    partition_by="processed_date",
    period=("processed_datetime", "day"),
)
DRIVERS = Entity(
    schemas.DRIVERS,
    repair_drivers,
    {"bad_license": f"(license_number RLIKE r'{LICENSE_PATTERN}') IS NOT TRUE"},
    partition_by="driver_status",
)
CUSTOMERS = Entity(
    schemas.CUSTOMERS,
    repair_customers,
    partition_by="signup_month",
    period=("signup_date", "month"),
)
LOCATIONS = Entity(
    schemas.LOCATIONS,
    repair_locations,
    {"missing_coordinates": "latitude IS NULL OR longitude IS NULL"},
    recoded_ids=True,
)

ENTITIES = {
    entity.name: entity for entity in (TRIPS, PAYMENTS, DRIVERS, CUSTOMERS, LOCATIONS)
}
SILVER_TABLES = tuple(entity.table_name for entity in ENTITIES.values())

# Revised rules: licence numbers are normalised before validation, and trip totals are recomputed
# from the cleansed fare components. Replay Bronze to migrate an existing lake to these rules.
REVISED_ENTITIES = {
    **ENTITIES,
    TRIPS.name: replace(
        TRIPS,
        repair=lambda rows: repair_trips(rows).withColumn(
            "total_amount", sum_fare_components()
        ),
    ),
    DRIVERS.name: replace(
        DRIVERS,
        repair=lambda rows: repair_drivers(rows).withColumn(
            "license_number", upper_case("license_number")
        ),
        rejections={
            "bad_license": f"(upper(trim(license_number)) RLIKE r'{LICENSE_PATTERN}') IS NOT TRUE"
        },
    ),
}

# Trip identifiers and the columns that change most often between loads.
TRIP_SUMMARY_COLUMNS = (
    "trip_code",
    "trip_id",
    "driver_id",
    "customer_id",
    "trip_date",
    "trip_status",
    "fare_amount",
    "total_amount",
    "modified_date",
)
