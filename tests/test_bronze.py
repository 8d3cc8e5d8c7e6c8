"""Tests for bronze ingestion by watermark, key range, backfill and change feed."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from farelake.bronze import bulk
from farelake.bronze.change_feed import extract_changes
from farelake.bronze.drift import read_file_sets, refused_file_sets
from farelake.bronze.ingest import (
    get_bronze_table,
    filter_changed_between,
    ingest,
    ingest_from_control_table,
)
from farelake.bronze.watermarks import INITIAL_WATERMARK, WatermarkControl
from farelake.monitoring.audit import audit_log
from farelake.quality import suites
from farelake.quality.checks import RULE_NAME, failing_rows
from farelake.sources.jdbc import Database
from farelake.sources.lake import Lake
from farelake.sources.sample import generate_sample_tables
from farelake.sources.schemas import PAYMENTS, SCHEMAS, SOURCE_TABLES
from tests.compare import assert_same_rows, column, values
from tests.rows import (
    MemorySource,
    at,
    change_record,
    make_dataframe,
    on,
    payment,
    trip,
)


@pytest.fixture
def control(lake):
    control = WatermarkControl(lake)
    control.start(["trips", "payments"])
    return control


@pytest.fixture
def database(spark):
    """Return an in-memory Derby database (bundled with Spark) seeded with ten trips."""
    database = Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    trips_df = make_dataframe(
        spark, "trips", *(trip(i, changed=i) for i in range(1, 11))
    )
    database.table("trips", SCHEMAS["trips"]).append(trips_df)
    return database


def test_incremental_load_ingests_only_rows_changed_since_last_run(
    spark, lake, control
):
    source = MemorySource(spark, trips=[trip(1), trip(1), trip(2, 2, driver_id=None)])
    (first_result,) = ingest(lake, source, "first", on(3), tables=["trips"])
    assert (first_result.rows_written, first_result.nulls_in_required) == (
        3,
        {"driver_id": 1},
    )
    source.tables["trips"].append(trip(3, 3))
    row_counts = [
        ingest(lake, source, run_id, on(3))[0].rows_written
        for run_id in ("second", "third")
    ]
    assert row_counts == [1, 0]
    assert column(get_bronze_table(lake, "trips").read(), "trip_id") == [1, 1, 2, 3]
    assert control.active() == {"trips": at(3), "payments": INITIAL_WATERMARK}


def test_failed_table_keeps_watermark_and_does_not_block_others(spark, lake, control):
    source = MemorySource(spark, trips=[trip(1)], payments=[payment(1)])
    source.unreachable.add("trips")
    with pytest.raises(ConnectionError):
        ingest(lake, source, "run", on(2))
    assert control.active() == {"trips": INITIAL_WATERMARK, "payments": at(1)}
    assert values(
        audit_log(lake, "run_audit").read(), "run_status", "error_message"
    ) == [
        ("Failed", "ConnectionError: trips is unreachable"),
        ("Succeeded", None),
    ]


def test_retry_is_idempotent_when_watermark_was_not_committed(spark, lake, control):
    source = MemorySource(spark, trips=[trip(1), trip(2)])
    ingest(lake, source, "stopped", on(2))
    control.start(["trips"])
    ingest(lake, source, "retry", on(3))
    assert values(get_bronze_table(lake, "trips").read(), "trip_id") == [(1,), (2,)]


def test_backfill_ends_at_midnight_and_overwrites_only_its_window(spark, lake):
    timestamps = [at(1, 0), at(1), at(2, 0), at(2), at(3)]
    rows = [
        payment(i, modified_date=timestamp) for i, timestamp in enumerate(timestamps)
    ]
    source = MemorySource(spark, payments=rows)
    assert bulk.backfill(lake, source, "payments", on(1), on(2)) == 3
    assert bulk.backfill(lake, source, "payments", on(2), on(2)) == 1
    bronze_rows = values(
        get_bronze_table(lake, "payments").read(), "payment_id", "run_date"
    )
    assert bronze_rows == [(1, on(1)), (2, on(1)), (3, on(2))]


def test_overlapping_backfill_ingests_only_missing_rows(spark, lake, control, caplog):
    source = MemorySource(spark, payments=[payment(1), payment(1), payment(2, 2)])
    ingest(lake, source, "daily", on(3))
    source.tables["payments"].append(payment(3))
    assert [
        bulk.backfill(lake, source, "payments", on(1), on(2)) for _ in range(2)
    ] == [1, 1]
    assert column(get_bronze_table(lake, "payments").read(), "payment_id") == [
        1,
        1,
        2,
        3,
    ]
    assert "already holds 3 rows" in caplog.text


def test_control_table_onboards_sources_and_isolates_failures(spark, lake, control):
    source = MemorySource(
        spark, trip_corrections=[{"correction_id": 1, "decided_at": at(4)}]
    )
    source.unreachable.add("promotions")
    watermark_columns = {
        "trip_corrections": "decided_at",
        "promotions": "valid_from",
        "trips": "load_date",
    }
    for table, watermark_column in watermark_columns.items():
        control.add_source(table, watermark_column)
    for expected in (1, 0):
        results = ingest_from_control_table(lake, source, "run", on(5))
        row_counts = {result.table: result.rows_written for result in results}
        assert row_counts == dict(
            payments=0, promotions=None, trips=None, trip_corrections=expected
        )
    advanced_watermarks = {
        n: row.value
        for n, row in control.governing().items()
        if row.value > INITIAL_WATERMARK
    }
    assert advanced_watermarks == {"trip_corrections": at(4)}


def test_jdbc_source_discovers_schema_and_key_range(database):
    assert database.key_range("trips", "trip_id") == (10, 1, 10)
    assert dict(database.discover("trips").dtypes)["modified_date"] == "timestamp_ntz"


@pytest.mark.parametrize(
    "low, high", [(1, 10), (-7, 5), (3, 4), (2**63 - 12, 2**63 - 2)]
)
def test_range_boundaries_partition_keys_evenly(low, high):
    boundaries = bulk.compute_range_boundaries(low, high, 4)
    for key in range(low, high + 1):
        assert sum(key >= start for start in boundaries) == 4 * (key - low) // (
            high - low + 1
        )


def test_narrow_bounds_partition_jdbc_table_without_dropping_rows(lake, database):
    copied_df = bulk.copy_table_by_key_range(
        lake, database, "trips", "trip_id", 3, bounds=(4, 6)
    ).read()
    assert values(copied_df.groupBy("range_no").count()) == [(0, 4), (1, 1), (2, 5)]
    assert_same_rows(copied_df.drop("range_no"), database.read("trips"))


def test_incremental_read_pushes_down_filter_and_partitions_evenly(database, capsys):
    recent_df = filter_changed_between(database.read("trips"), at(6), None)
    assert values(recent_df.groupBy(spark_partition_id()).count()) == [
        (n, 1) for n in range(4)
    ]
    recent_df.explain("formatted")
    assert "GreaterThan(modified_date" in capsys.readouterr().out


def test_jdbc_database_serves_as_source_and_control_store(spark, tmp_path, database):
    lake = Lake(spark, str(tmp_path), control_database=database)
    WatermarkControl(lake).start(["trips"], at=at(7))
    ingest(lake, database, "run", on(11))
    assert column(get_bronze_table(lake, "trips").read(), "trip_id") == [8, 9, 10]

    # The error message is synthetic test data.
    entry = {
        "audit_id": 1,
        "start_time": datetime(2026, 3, 1),
        "error_message": "é\n" * 2000,
    }
    log = audit_log(lake, "run_audit")
    for _ in range(2):
        log.record_once([entry])
    audit_rows = values(log.read(), "records_written", "error_message")
    assert audit_rows == [(3, None), (None, entry["error_message"])]


def test_cdc_extract_keeps_deletes_and_resumes_from_last_version(spark, lake):
    changes = [
        change_record(1, "I", 1),
        change_record(1, "I", 1),
        change_record(3, "D", 1),
        change_record(2, "U", 2),
    ]
    source = MemorySource(spark, trips=[trip(1), trip(2)], trip_changes=changes)
    extract_changes(lake, source)
    changes.append(change_record(8, "U", 9))
    table = extract_changes(lake, source)
    bronze_rows = values(
        table.read(), "trip_id", "change_operation", "change_count", "trip_code"
    )
    assert bronze_rows == [(1, "D", 2, None), (2, "U", 1, "T2"), (9, "U", 1, None)]
    assert table.mark("change_version") == 8


def test_schema_drift_is_accepted_or_rejected_with_reason(spark, lake, tmp_path):
    payments_df = make_dataframe(spark, "payments", payment(1))
    file_sets = {
        "wider": payments_df.drop("gateway_reference").withColumn(
            "currency", lit("EUR")
        ),
        "lacking": payments_df.drop("amount"),
        "retyped": payments_df.withColumn("trip_id", lit("one")),
    }
    paths = {name: str(tmp_path / name) for name in file_sets}
    for name, path in paths.items():
        file_sets[name].write.parquet(path)
    accepted_df = read_file_sets(lake, PAYMENTS, paths, "run")
    assert values(accepted_df, "file_set", "gateway_reference", "currency") == [
        ("wider", None, "EUR")
    ]
    assert values(
        refused_file_sets(lake).read(), "file_set", "column_name", "difference"
    ) == [
        ("lacking", "amount", "missing_required"),
        ("retyped", "trip_id", "type_mismatch"),
    ]


def test_sample_data_satisfies_all_declared_constraints(spark):
    tables = generate_sample_tables(spark, trips=500, last_load=on(31))
    for name, table_spec in SOURCE_TABLES.items():
        rules = [
            *suites.required_and_length_rules(table_spec),
            *suites.constraint_rules(table_spec),
            *suites.uniqueness_rules(table_spec),
            *suites.foreign_key_rules(table_spec, tables.get),
        ]
        assert values(failing_rows(tables[name], rules), RULE_NAME) == []
