"""Tests for Silver cleansing, upserts and the CDC replica."""

import random
from dataclasses import replace
from datetime import date

import pytest

from farelake.gold.build import DRIVER_DAILY
from farelake.monitoring.audit import audit_log
from farelake.operators import merge, placement
from farelake.operators.merge import RowCounts
from farelake.silver.deletes import apply_deletes
from farelake.silver.entities import CUSTOMERS, DRIVERS, LOCATIONS, PAYMENTS, TRIPS
from farelake.silver.replica import TripReplica
from farelake.silver.tables import (
    REJECT_REASON,
    RowCountMismatchError,
    SilverTable,
    load_silver,
)
from farelake.sources.readers import read_table, split_by_load_date
from tests.compare import assert_same_rows, column, values
from tests.rows import (
    at,
    change_record,
    customer,
    driver,
    make_dataframe,
    location,
    on,
    payment,
    trip,
)


def random_trip_versions(seed):
    """Generate versions of 12 trips with changing dates, null customers and late arrivals."""
    rng = random.Random(seed)
    versions = [
        trip(
            trip_id,
            modified_day,
            pickup_datetime=at(rng.randint(1, 4)),
            driver_id=rng.randint(1, 2),
            customer_id=rng.choice([1, 1, None]),
            trip_status=rng.choice(["Completed", " completed", "Cancelled"]),
            load_date=on(modified_day + rng.randint(1, 6)),
        )
        for trip_id in range(12)
        for modified_day in rng.sample(range(1, 9), 3)
    ]
    return rng.sample(versions + versions[:9], 45)


def test_cleanse_keeps_latest_version_without_falling_back_to_older_ones(spark):
    raw_df = make_dataframe(
        spark,
        "trips",
        trip(1, 2, total_amount=2.0),
        trip(1, 1, total_amount=1.0, load_date=on(9)),
        trip(2, trip_code="reentered"),
        trip(3, trip_code="reentered"),
        trip(4, 1),
        trip(4, 2, driver_id=None),
        trip(5, 1, customer_id=None),
        trip(5, 2),
    )
    assert values(TRIPS.cleanse(raw_df), "trip_id", "total_amount") == [
        (1, 2),
        (3, 10),
        (5, 10),
    ]
    assert values(TRIPS.rejected(raw_df), "trip_id", "modified_date") == [(4, at(2))]


def test_cleanse_repairs_invalid_trip_values(spark):
    invalid_trip = trip(
        2, dropoff_datetime=at(1, 7), fare_amount=-1.0, trip_distance_miles=-2.0
    )
    repaired_df = TRIPS.cleanse(make_dataframe(spark, "trips", trip(1), invalid_trip))
    columns = [
        "dropoff_datetime",
        "fare_amount",
        "trip_distance_miles",
        "trip_duration_min_calc",
    ]
    assert values(repaired_df, *columns, "total_amount") == [
        (at(1, 8, 20), 8, 4, 20, 10),
        (None, None, 0, 21, 10),
    ]


def test_cleanse_rejects_malformed_license_numbers(spark):
    # These license numbers are synthetic test data.
    licenses = [
        "LIC-123456",
        "LIC-123456\n",
        " LIC-123456",
        "lic-123456",
        "LIC-١٢٣٤٥٦",
        "LIC-1",
    ]
    raw_df = make_dataframe(
        spark, "drivers", *(driver(i, license_number=v) for i, v in enumerate(licenses))
    )
    assert column(DRIVERS.cleanse(raw_df), "driver_id") == [0]


def test_load_reconciles_row_counts_and_writes_audit_log(spark, lake):
    rows = [payment(1, amount=0.0), payment(1, amount=0.0), payment(2, amount=-1.0)]
    raw_df = make_dataframe(
        spark, "payments", *rows, payment(3, amount=None), payment(4, changed=5)
    )
    counts = load_silver(lake, {"payments": raw_df}, "run", load_dates=[on(2)])
    assert counts == {
        "silver_payments": RowCounts(4, inserted=1, rejected=2, superseded=1)
    }
    ingestion_metadata = values(
        spark.table("silver_payments"), "_ingestion_run_id", "_load_date"
    )
    assert ingestion_metadata == [("run", "2026-03-02")]
    reasons = values(
        SilverTable(lake, PAYMENTS).rejected.read(), "payment_id", REJECT_REASON
    )
    assert reasons == [(2, "negative_amount"), (3, "missing_amount")]
    audit_rows = values(
        audit_log(lake, "job_audit").read(), "run_status", "records_processed"
    )
    assert audit_rows == [("Succeeded", 4)]


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    silver = SilverTable(lake, TRIPS)
    initial_rows = [trip(1), trip(2), trip(3, pickup_datetime=at(2))]
    silver.upsert(make_dataframe(spark, "trips", *initial_rows), "first")
    unaffected_files = silver.table.read(partitions=[on(2)]).inputFiles()
    batch_df = make_dataframe(
        spark,
        "trips",
        trip(1, 2),
        trip(2, 2, customer_id=None),
        trip(4),
        initial_rows[2],
    )
    assert silver.upsert(batch_df, "second") == RowCounts(
        4, 1, updated=1, deleted=1, rejected=1
    )
    assert silver.table.read(partitions=[on(2)]).inputFiles() == unaffected_files

    before_retry = silver.table.snapshot()
    silver.upsert(batch_df, "retry")
    assert silver.table.snapshot() == before_retry
    assert silver.rejected.read().count() == 1


@pytest.mark.usefixtures("both_plans")
def test_out_of_order_batches_match_full_rebuild(spark, lake):
    rows = random_trip_versions(seed=1)
    silver = SilverTable(lake, TRIPS)
    for start in (0, 15, 30, 15):
        silver.upsert(
            make_dataframe(spark, "trips", *rows[start : start + 15]), f"batch-{start}"
        )
        DRIVER_DAILY.refresh(lake, silver.table)
    expected_df = TRIPS.cleanse(make_dataframe(spark, "trips", *rows))
    assert_same_rows(silver.table.read().select(expected_df.columns), expected_df)
    assert_same_rows(DRIVER_DAILY.read(lake), DRIVER_DAILY.compute(expected_df))


def test_upsert_materializes_only_moved_stale_or_rejected_keys(
    spark, lake, monkeypatch
):
    silver = SilverTable(lake, TRIPS)
    materialized_keys = []
    materialize = merge.materialize

    def materialize_spy(df):
        materialized_df = materialize(df)
        materialized_keys.extend(column(materialized_df, "trip_code"))
        return materialized_df

    silver.upsert(
        make_dataframe(spark, "trips", *(trip(trip_id, 2) for trip_id in (1, 2, 3, 4))),
        "first",
    )
    monkeypatch.setattr(merge, "materialize", materialize_spy)
    moved = trip(2, 3, pickup_datetime=at(2))
    stale = trip(3)
    rejected = trip(4, 3, driver_id=None)
    silver.upsert(
        make_dataframe(spark, "trips", trip(1, 3), moved, stale, rejected, trip(5)),
        "second",
    )
    assert materialized_keys == ["T2", "T3", "T4"]
    assert values(silver.table.read(), "trip_id", "trip_date", "_ingestion_run_id") == [
        (1, on(1), "second"),
        (2, on(2), "second"),
        (3, on(1), "first"),
        (5, on(1), "second"),
    ]


def test_upsert_handles_large_partitions_and_skewed_keys(spark, lake, monkeypatch):
    monkeypatch.setattr(placement, "ROWS_PER_TASK", 3)
    rows = random_trip_versions(seed=2) + [trip(20)] * 9
    silver = SilverTable(lake, TRIPS)
    for batch in (rows[:15], rows[15:]):
        silver.upsert(make_dataframe(spark, "trips", *batch), "run")
    expected_df = TRIPS.cleanse(make_dataframe(spark, "trips", *rows))
    assert_same_rows(silver.table.read().select(expected_df.columns), expected_df)
    assert len(silver.table.read().inputFiles()) > len(silver.table.snapshot().folders)


def test_upsert_can_be_retried_after_failure_before_commit(spark, lake, monkeypatch):
    silver = SilverTable(lake, TRIPS)
    silver.upsert(make_dataframe(spark, "trips", trip(1), trip(2)), "first")
    invalid_update_df = make_dataframe(spark, "trips", trip(1, 2, customer_id=None))

    def fail_commit(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(silver.table, "commit", fail_commit)
        silver.upsert(invalid_update_df, "second")
    assert column(silver.table.read(), "trip_id") == [1, 2]
    silver.upsert(invalid_update_df, "second")
    assert column(silver.table.read(), "trip_id") == [2]
    assert column(silver.rejected.read(), "trip_id") == [1]


def test_replace_dates_rejects_table_partitioned_by_month(spark, lake):
    customers_df = CUSTOMERS.cleanse(make_dataframe(spark, "customers", customer(1)))
    with pytest.raises(ValueError, match="stored by month"):
        SilverTable(lake, CUSTOMERS).replace_dates(customers_df, on(1), on(2), "run")


def test_location_code_change_restores_superseded_location(spark, lake):
    silver = SilverTable(lake, LOCATIONS)
    silver.upsert(
        make_dataframe(
            spark, "locations", location(1), location(2, 2, location_code="L1")
        ),
        "a",
    )
    assert values(silver.table.read(), "location_id", "location_code") == [(2, "L1")]
    silver.upsert(make_dataframe(spark, "locations", location(2, 3)), "b")
    assert values(silver.table.read(), "location_id", "location_code") == [
        (1, "L1"),
        (2, "L2"),
    ]


def test_rejected_locations_are_not_duplicated_across_runs(spark, lake):
    silver = SilverTable(lake, LOCATIONS)
    batches = [[location(1, latitude=None)], [], [location(2, latitude=None)]]
    for run_id, batch in enumerate(batches):
        silver.upsert(make_dataframe(spark, "locations", *batch), str(run_id))
    rejected = values(silver.rejected.read(), "location_id", "_ingestion_run_id")
    assert rejected == [(1, "0"), (2, "2")]


def test_row_count_reconciliation_fails_when_cleansing_drops_rows(spark, lake):
    lossy_entity = replace(
        TRIPS, repair=lambda df: TRIPS.repair(df).filter("trip_id > 1")
    )
    silver = SilverTable(lake, lossy_entity)
    with pytest.raises(RowCountMismatchError):
        silver.refresh(
            make_dataframe(spark, "trips", trip(1), trip(2), trip(2, 2)), "run"
        )
    assert not silver.table.exists()


@pytest.mark.parametrize("entity", [TRIPS, PAYMENTS], ids=lambda entity: entity.name)
def test_daily_load_rewrites_at_most_12_percent_of_rows(
    spark, lake, large_source_dir, entity
):
    raw_df = read_table(spark, large_source_dir, entity.name)
    silver = SilverTable(lake, entity)
    for batch_df in split_by_load_date(raw_df, date(2026, 9, 29), date(2026, 9, 30))[
        :2
    ]:
        silver.upsert(batch_df, "run")
    current = silver.table.snapshot()
    rewritten = current.without(silver.table.snapshot(0).folders)
    assert 0 < rewritten.row_count <= 0.12 * current.row_count


def test_unaffected_customer_and_replica_partitions_are_not_rewritten(spark, lake):
    customers = SilverTable(lake, CUSTOMERS)
    replica = TripReplica(lake)
    customers.upsert(
        make_dataframe(
            spark, "customers", customer(1), customer(2, signup_date=on(40))
        ),
        "a",
    )
    customers.upsert(make_dataframe(spark, "customers", customer(1, 2)), "b")
    replica.seed(make_dataframe(spark, "trips", trip(1), trip(10**12)))
    replica.apply(
        make_dataframe(spark, "trip_changes", change_record(1, "U", 10**12)), "b"
    )
    for table in (customers.table, replica.table):
        files_before, files_after = (
            set(table.read(version).inputFiles()) for version in (0, 1)
        )
        assert (len(files_before & files_after), len(files_after)) == (1, 2)


@pytest.mark.usefixtures("both_plans")
def test_hard_delete_persists_across_loads_until_higher_change_version(spark, lake):
    def apply_changes(*changes):
        counts = apply_deletes(
            lake, make_dataframe(spark, "trip_changes", *changes), "feed"
        )
        return counts.deleted, counts.inserted

    silver = SilverTable(lake, TRIPS)
    silver.upsert(
        make_dataframe(spark, "trips", trip(1, 2), trip(2, 2), trip(3)), "first"
    )
    batch = [
        change_record(5, "D", 1),
        change_record(6, "D", 2),
        change_record(3, "D", 3),
        change_record(4, "U", 3),
    ]
    assert [apply_changes(*batch), apply_changes(*batch)] == [(2, 0), (0, 0)]
    late_rows = [trip(1), trip(9, trip_code="T1"), trip(2, 3, total_amount=20.0)]
    silver.upsert(make_dataframe(spark, "trips", *late_rows), "late")
    assert column(silver.table.read(), "trip_id") == [3]
    assert apply_changes(change_record(2, "I", 1), change_record(7, "I", 2)) == (0, 1)
    assert values(silver.table.read(), "trip_id", "total_amount") == [(2, 20), (3, 10)]


@pytest.mark.usefixtures("both_plans")
def test_replica_reinserts_deleted_trip_only_for_higher_change_version(spark, lake):
    replica = TripReplica(lake)
    replica.seed(make_dataframe(spark, "trips", trip(1), trip(2), trip(3)))
    deletes_df = make_dataframe(
        spark,
        "trip_changes",
        change_record(5, "D", 1),
        change_record(6, "D", 2),
        change_record(7, "D", 9),
    )
    assert replica.apply(deletes_df, "deletes").deleted == 2
    next_batch = [
        change_record(4, "U", 1),
        change_record(8, "I", 2, pickup_datetime=None),
        change_record(1, "I", 9),
    ]
    replica.apply(make_dataframe(spark, "trip_changes", *next_batch), "later")
    assert values(replica.read(), "trip_id", "change_version") == [(2, 8), (3, None)]
