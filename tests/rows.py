"""Factories for valid source rows with per-test overrides. All people and places are fictional."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.readers import records_to_dataframe
from farelake.sources.schemas import SCHEMAS


def at(day: int, hour: int = 12, minute: int = 0) -> datetime:
    """Return a timestamp on the given day, where day 1 is 1 March 2026."""
    return datetime(2026, 3, 1, hour, minute) + timedelta(days=day - 1)


def on(day: int) -> date:
    return at(day).date()


def make_dataframe(spark: SparkSession, table: str, *records: dict) -> DataFrame:
    """Build a DataFrame with the table's declared schema, converting floats to decimals."""
    converted_records = [
        {
            key: Decimal(str(v)) if isinstance(v, float) else v
            for key, v in record.items()
        }
        for record in records
    ]
    return records_to_dataframe(spark, converted_records, SCHEMAS[table])


class MemorySource:
    """In-memory source system whose tables tests can modify between loads."""

    def __init__(self, spark: SparkSession, **tables: list[dict]):
        self.spark = spark
        self.tables = tables
        self.unreachable = set()

    def read(self, table: str) -> DataFrame:
        if table in self.unreachable:
            raise ConnectionError(f"{table} is unreachable")
        return make_dataframe(self.spark, table, *self.tables.get(table, []))

    def discover(self, table: str) -> DataFrame:
        return self.read(table)

    def read_ranges(self, table, key, boundaries) -> DataFrame:
        return self.read(table)


def trip(record_id: int, changed: int = 1, **overrides) -> dict:
    """Build a trip record last modified on day ``changed`` and loaded the next day."""
    return {
        "trip_id": record_id,
        "trip_code": f"T{record_id}",
        "driver_id": 1,
        "customer_id": 1,
        "pickup_location_id": 1,
        "dropoff_location_id": 1,
        "request_datetime": at(1, 7, 55),
        "pickup_datetime": at(1, 8),
        "dropoff_datetime": at(1, 8, 20),
        "trip_distance_miles": 4.0,
        "trip_duration_min": 21,
        "fare_amount": 8.0,
        "tip_amount": 1.0,
        "tax_amount": 1.0,
        "total_amount": 10.0,
        "trip_status": "Completed",
        **_change_tracking_fields(changed),
        **overrides,
    }


def payment(record_id: int, changed: int = 1, **overrides) -> dict:
    return {
        "payment_id": record_id,
        "payment_code": f"P{record_id}",
        "trip_id": record_id,
        "payment_method": "Card",
        "payment_status": "Success",
        "amount": 10.0,
        "processed_datetime": at(1, 9),
        **_change_tracking_fields(changed),
        **overrides,
    }


def driver(record_id: int, changed: int = 1, **overrides) -> dict:
    return {
        "driver_id": record_id,
        "driver_code": f"D{record_id}",
        "first_name": "Ada",
        "last_name": "Ashby",
        "license_number": f"LIC-{record_id:06d}",
        "hire_date": on(1),
        "driver_status": "Active",
        **_change_tracking_fields(changed),
        **overrides,
    }


def customer(record_id: int, changed: int = 1, **overrides) -> dict:
    return {
        "customer_id": record_id,
        "customer_code": f"C{record_id}",
        "first_name": "Bo",
        "last_name": "Brandt",
        "signup_date": on(1),
        "loyalty_tier": "Gold",
        **_change_tracking_fields(changed),
        **overrides,
    }


def location(record_id: int, changed: int = 1, **overrides) -> dict:
    return {
        "location_id": record_id,
        "location_code": f"L{record_id}",
        "zone_name": "Old Town",
        "borough": "Centre",
        "city": "Alderport",
        "state_code": "XN",
        "latitude": 40.0,
        "longitude": -30.0,
        "is_active": True,
        **_change_tracking_fields(changed),
        **overrides,
    }


def change_record(version: int, operation: str, trip_id: int, **overrides) -> dict:
    after_image = {} if operation == "D" else trip(trip_id)
    cdc_metadata = {
        "change_version": version,
        "change_operation": operation,
        "changed_at": at(1),
    }
    return {**after_image, **cdc_metadata, "trip_id": trip_id, **overrides}


def _change_tracking_fields(changed: int) -> dict:
    return {
        "created_date": at(1),
        "modified_date": at(changed),
        "load_date": on(changed + 1),
    }
