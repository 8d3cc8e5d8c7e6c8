"""Write edge-case and empty variants of the source extracts for testing."""

from pathlib import Path

import duckdb

from farelake.sources.schemas import SCHEMAS, SOURCE_TABLES

# Each value is assigned to about a third of the rows to simulate data skew.
HOT_VALUES = {
    "trips": {
        "trip_code": "'HOT'",
        "customer_id": 2,
        "driver_id": 3,
        "pickup_location_id": 4,
    },
    "payments": {"payment_code": "'HOT'", "trip_id": 5},
    "customers": {"customer_code": "'HOT'"},
    "trip_changes": {"trip_id": 5},
    "run_audit": {"run_id": "'hot'"},
    "job_audit": {"run_id": "'hot'"},
    "quality_audit": {"run_id": "'hot'"},
}

# Each column is set to null in about a seventh of the rows.
NULLED_COLUMNS = {
    "trips": [
        "dropoff_datetime",
        "trip_duration_min",
        "fare_amount",
        "tip_amount",
        "driver_id",
    ],
    "payments": ["amount", "gateway_reference"],
    "drivers": ["email", "vehicle_make", "home_location_id"],
    "customers": ["email", "loyalty_tier", "home_location_id"],
    "locations": ["latitude"],
    "trip_changes": ["pickup_datetime", "total_amount"],
    "trip_corrections": ["fare_amount"],
    "alert_requests": ["payload"],
    "run_audit": ["source_table", "end_time", "records_read", "error_message"],
    "job_audit": ["target_table", "end_time", "records_processed"],
}


def write_edge_case_extracts(source_dir: Path, target_dir: Path) -> None:
    """Copy the extracts, injecting hot keys, extra nulls and exact duplicates."""
    for table in SCHEMAS:
        relation = duckdb.sql(
            f"SELECT *, hash(t) AS _row FROM '{source_dir}/{table}.parquet' t"
        )
        for column, value in HOT_VALUES.get(table, {}).items():
            relation = _overwrite(relation, column, value, one_in=3)
        for column in NULLED_COLUMNS.get(table, []):
            relation = _overwrite(relation, column, "NULL", one_in=7)
        if table in SOURCE_TABLES or table == "trip_changes":
            relation = relation.union(relation.filter("_row % 5 = 0"))
        relation.project("* EXCLUDE (_row)").write_parquet(
            f"{target_dir}/{table}.parquet"
        )


def write_empty_extracts(source_dir: Path, target_dir: Path) -> None:
    """Copy the watermark control table in full and only the schema of every other table."""
    for table in SCHEMAS:
        relation = duckdb.read_parquet(f"{source_dir}/{table}.parquet")
        output = relation if table == "watermark_control" else relation.limit(0)
        output.write_parquet(f"{target_dir}/{table}.parquet")


def _overwrite(relation, column, value, one_in):
    predicate = f"md5_number_lower(_row || '{column}') % {one_in} = 0"
    return relation.project(
        f"* REPLACE (IF({predicate}, {value}, {column}) AS {column})"
    )
