"""Schemas and constraints of the source system's tables.

Readers, quality rules and masking policies are all derived from these declarations, so a new
column or constraint only needs to be defined once.
"""

from dataclasses import dataclass
from enum import Enum, auto

SOURCE_SYSTEM = "dispatch"

# Data classification tags.
PUBLIC = "Public"
PII = "PII"
FINANCIAL = "Financial"

# Accepted values for source columns, in normalized form.
TRIP_STATUSES = ("COMPLETED", "CANCELLED", "NOSHOW")
PAYMENT_METHODS = ("CARD", "WALLET", "CASH", "CORPORATE")
PAYMENT_STATUSES = ("SUCCESS", "FAILED", "REFUNDED", "PENDING")
DRIVER_STATUSES = ("ACTIVE", "INACTIVE", "SUSPENDED")


class Nullability(Enum):
    """Whether a column is guaranteed non-null, required but needs a null check, or nullable."""

    GUARANTEED = auto()
    REQUIRED = auto()
    OPTIONAL = auto()


REQUIRED = Nullability.REQUIRED
OPTIONAL = Nullability.OPTIONAL


@dataclass(frozen=True)
class Field:
    """A source column and its constraints. ``parent`` is the table a foreign key references."""

    name: str
    type: str
    presence: Nullability = Nullability.GUARANTEED
    max_length: int | None = None
    accepted: tuple[str, ...] = ()
    minimum: int | None = None
    maximum: int | None = None
    unique: bool = False
    parent: str | None = None
    tag: str = PUBLIC


@dataclass(frozen=True)
class SourceTable:
    """A business table. The first column is the source id and the second is the natural key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def code_column(self) -> str:
        return self.fields[1].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.presence is not OPTIONAL]

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Map each foreign key column to the table it references."""
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


_CHANGE_TRACKING_FIELDS = (
    Field("created_date", "timestamp_ntz"),
    Field("modified_date", "timestamp_ntz"),
    Field("load_date", "date"),
)

_PERSON_FIELDS = (
    Field("first_name", "string", max_length=50),
    Field("last_name", "string", max_length=50),
    Field("email", "string", OPTIONAL, max_length=100, tag=PII),
    Field("phone", "string", OPTIONAL, max_length=20, tag=PII),
)

TRIPS = SourceTable(
    "trips",
    (
        Field("trip_id", "bigint"),
        Field("trip_code", "string", unique=True),
        Field("driver_id", "bigint", REQUIRED, parent="drivers"),
        Field("customer_id", "bigint", REQUIRED, parent="customers"),
        Field("pickup_location_id", "bigint", parent="locations"),
        Field("dropoff_location_id", "bigint", parent="locations"),
        Field("request_datetime", "timestamp_ntz"),
        Field("pickup_datetime", "timestamp_ntz"),
        Field("dropoff_datetime", "timestamp_ntz", OPTIONAL),
        Field("trip_distance_miles", "decimal(8,2)", minimum=0),
        Field("trip_duration_min", "int", OPTIONAL),
        Field("fare_amount", "decimal(10,2)", REQUIRED, tag=FINANCIAL),
        Field("tip_amount", "decimal(10,2)", REQUIRED, tag=FINANCIAL),
        Field("tax_amount", "decimal(10,2)", REQUIRED, tag=FINANCIAL),
        Field("total_amount", "decimal(12,2)", tag=FINANCIAL),
        Field("trip_status", "string", accepted=TRIP_STATUSES),
        Field("customer_rating", "decimal(2,1)", OPTIONAL, minimum=1, maximum=5),
        Field("driver_rating", "decimal(2,1)", OPTIONAL, minimum=1, maximum=5),
        *_CHANGE_TRACKING_FIELDS,
    ),
)

PAYMENTS = SourceTable(
    "payments",
    (
        Field("payment_id", "bigint"),
        Field("payment_code", "string", unique=True),
        Field("trip_id", "bigint", parent="trips"),
        Field("payment_method", "string", accepted=PAYMENT_METHODS),
        Field("payment_status", "string", accepted=PAYMENT_STATUSES),
        Field("amount", "decimal(10,2)", REQUIRED, minimum=0, tag=FINANCIAL),
        Field("processed_datetime", "timestamp_ntz"),
        Field("gateway_reference", "string", OPTIONAL, max_length=50),
        *_CHANGE_TRACKING_FIELDS,
    ),
)

DRIVERS = SourceTable(
    "drivers",
    (
        Field("driver_id", "bigint"),
        Field("driver_code", "string", unique=True),
        *_PERSON_FIELDS,
        Field("license_number", "string", unique=True, tag=PII),
        Field("vehicle_make", "string", OPTIONAL),
        Field("vehicle_model", "string", OPTIONAL),
        Field("vehicle_year", "int", OPTIONAL),
        Field("hire_date", "date"),
        Field("driver_status", "string", accepted=DRIVER_STATUSES),
        Field("home_location_id", "bigint", OPTIONAL, parent="locations"),
        *_CHANGE_TRACKING_FIELDS,
    ),
)

CUSTOMERS = SourceTable(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("customer_code", "string", unique=True),
        *_PERSON_FIELDS,
        Field("signup_date", "date"),
        Field("preferred_payment_method", "string", OPTIONAL),
        Field("loyalty_tier", "string", REQUIRED),
        Field("home_location_id", "bigint", OPTIONAL, parent="locations"),
        *_CHANGE_TRACKING_FIELDS,
    ),
)

LOCATIONS = SourceTable(
    "locations",
    (
        Field("location_id", "bigint"),
        Field("location_code", "string", unique=True),
        Field("zone_name", "string", max_length=100),
        Field("borough", "string"),
        Field("city", "string"),
        Field("state_code", "string"),
        Field("latitude", "decimal(9,6)", REQUIRED),
        Field("longitude", "decimal(9,6)", REQUIRED),
        Field("is_active", "boolean"),
        *_CHANGE_TRACKING_FIELDS,
    ),
)

SOURCE_TABLES = {
    table.name: table for table in (TRIPS, PAYMENTS, DRIVERS, CUSTOMERS, LOCATIONS)
}

PII_COLUMNS = {
    f.name for table in SOURCE_TABLES.values() for f in table.fields if f.tag == PII
}

# DDL schemas for every table that can be read by name: business tables, feeds and control tables.
SCHEMAS = {
    **{name: table.ddl for name, table in SOURCE_TABLES.items()},
    "trip_changes": """
        change_version bigint, change_operation string, changed_at timestamp_ntz, trip_id bigint,
        trip_code string, driver_id bigint, customer_id bigint, pickup_datetime timestamp_ntz,
        total_amount decimal(12,2), trip_status string""",
    "trip_corrections": """
        correction_id bigint, trip_code string, decision string, decided_at timestamp_ntz,
        driver_id bigint, customer_id bigint, pickup_datetime timestamp_ntz,
        trip_distance_miles decimal(8,2), fare_amount decimal(10,2), steward_note string""",
    "alert_requests": "request_id bigint, received_at timestamp_ntz, payload string",
    "watermark_control": """
        watermark_id bigint, source_system string, source_schema string, source_table string,
        watermark_column string, last_watermark_value timestamp_ntz, last_run_id string,
        last_load_status string, last_updated_date timestamp_ntz, is_active boolean""",
    "run_audit": """
        audit_id bigint, flow_name string, run_id string, trigger_type string, source_table string,
        start_time timestamp_ntz, end_time timestamp_ntz, run_status string, records_read bigint,
        records_written bigint, records_rejected bigint, error_message string,
        created_date timestamp_ntz""",
    "job_audit": """
        audit_id bigint, job_name string, run_id string, cluster_id string, layer_from string,
        layer_to string, target_table string, start_time timestamp_ntz, end_time timestamp_ntz,
        run_status string, records_processed bigint, records_inserted bigint,
        records_updated bigint, records_deleted bigint, error_message string,
        created_date timestamp_ntz""",
    "quality_audit": """
        audit_id bigint, run_id string, layer_name string, checked_table string, rule_name string,
        rule_category string, records_checked bigint, records_failed bigint, severity string,
        execution_datetime timestamp_ntz""",
}
