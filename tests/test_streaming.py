"""Tests for streaming jobs: restarts, micro-batch replay and late-arriving data."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from farelake.bronze.ingest import read_bronze
from farelake.gold.build import LOCATION_DAILY
from farelake.monitoring.alerts import alert_log
from farelake.quality.rules import null_check
from farelake.silver.entities import TRIPS
from farelake.silver.replica import TripReplica
from farelake.silver.tables import load_silver, stored
from farelake.sources import snapshot
from farelake.streaming import jobs
from farelake.streaming.sources import read_file_stream, for_each_batch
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


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Write records to the input directory and run a job until all available data is processed."""

    def write_and_run(job, table, *records):
        input_dir = str(tmp_path / "inbox")
        if records:
            make_dataframe(spark, table, *records).write.mode("append").parquet(
                input_dir
            )
        job(read_file_stream(spark, input_dir, table), lake).awaitTermination()

    return write_and_run


@pytest.fixture
def deliver_with_replay(deliver, monkeypatch):
    """Like ``deliver``, but fail the job after its writes and restart it to replay the batch."""

    def failing_for_each_batch(stream, lake, name, handler, interval):
        def process_then_fail(batch_df, run_id):
            handler(batch_df, run_id)
            raise OSError("stopped before the progress was stored")

        return for_each_batch(stream, lake, name, process_then_fail, interval)

    def write_and_run_with_replay(job, table, *records):
        with monkeypatch.context() as patch:
            patch.setattr(jobs, "for_each_batch", failing_for_each_batch)
            with pytest.raises(
                StreamingQueryException, match="before the progress was stored"
            ):
                deliver(job, table, *records)
        deliver(job, table)

    return write_and_run_with_replay


def test_bronze_ingests_each_file_once_and_preserves_duplicates(spark, lake, deliver):
    job = partial(jobs.ingest_bronze, table="payments")
    first_batch = [payment(1, 5), payment(1, 5)]
    second_batch = [payment(2, amount=None)]
    for records in (first_batch, [], second_batch):
        deliver(job, "payments", *records)
    expected_df = make_dataframe(spark, "payments", *first_batch, *second_batch)
    assert_same_rows(read_bronze(lake, "payments"), expected_df)


def test_unsorted_input_produces_one_bronze_file_per_date_after_replay(
    spark, lake, tmp_path, deliver_with_replay
):
    payments_df = make_dataframe(
        spark, "payments", *(payment(i, i % 3) for i in range(60))
    )
    payments_df.repartition(8).write.parquet(str(tmp_path / "inbox"))
    deliver_with_replay(partial(jobs.ingest_bronze, table="payments"), "payments")
    assert_same_rows(read_bronze(lake, "payments"), payments_df)
    assert len(read_bronze(lake, "payments").inputFiles()) == 3


def test_single_date_files_are_ingested_without_shuffle(
    spark, lake, tmp_path, deliver, monkeypatch, capsys
):
    original_write = snapshot.write_parquet

    def explain_and_write(df, *args, **options):
        df.explain()
        original_write(df, *args, **options)

    batches = [[payment(10 * day + i, day) for i in range(5)] for day in (1, 2, 3)]
    for batch in batches:
        make_dataframe(spark, "payments", *batch).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
    monkeypatch.setattr(snapshot, "write_parquet", explain_and_write)
    deliver(partial(jobs.ingest_bronze, table="payments"), "payments")
    plan = capsys.readouterr().out
    bronze_df = read_bronze(lake, "payments")
    assert "Physical Plan" in plan and "Exchange" not in plan
    assert_same_rows(
        bronze_df,
        make_dataframe(spark, "payments", *(row for batch in batches for row in batch)),
    )
    assert len(bronze_df.inputFiles()) == 3


def test_bronze_to_gold_refreshes_marts_and_replay_is_idempotent(
    spark, lake, tmp_path, deliver, deliver_with_replay
):
    def start_pipeline(trips_stream, lake):
        return jobs.bronze_to_gold(
            trips_stream, read_file_stream(spark, f"{tmp_path}/paid", "payments"), lake
        )

    dimensions = {
        "drivers": driver(1),
        "customers": customer(1),
        "locations": location(1),
    }
    load_silver(
        lake,
        {name: make_dataframe(spark, name, row) for name, row in dimensions.items()},
        "setup",
    )
    make_dataframe(spark, "payments", payment(2, payment_method="Cash")).write.parquet(
        f"{tmp_path}/paid"
    )
    metric_columns = ["lifetime_value", "actual_preferred_payment_method"]
    deliver_with_replay(start_pipeline, "trips", trip(1, driver_id=9))
    assert values(spark.table("gold_customer_behavior"), *metric_columns) == [
        (10, None)
    ]
    deliver(start_pipeline, "trips", trip(2, pickup_datetime=at(2)))
    assert values(spark.table("gold_customer_behavior"), *metric_columns) == [
        (20, "CASH")
    ]
    row_counts = {
        name: table.snapshot().row_count
        for name, table in lake.tables_by_sql_name().items()
    }
    expected = {
        "bronze_trips": 2,
        "bronze_payments": 1,
        "quarantine_trips": 1,
        "alerts": 1,
    }
    assert expected.items() <= row_counts.items()


def test_corrections_retract_revenue_and_stale_rows_do_not_restore_rejected_trips(
    lake, deliver, deliver_with_replay
):
    job = partial(jobs.upsert_silver, entity=TRIPS, marts=[LOCATION_DAILY])
    deliver_with_replay(job, "trips", trip(1), trip(2), trip(3, 5, customer_id=None))
    moved = trip(1, 2, pickup_datetime=at(2))
    cancelled = trip(2, 2, trip_status="Cancelled")
    deliver(job, "trips", moved, cancelled, trip(3))
    assert column(stored(lake)("trips"), "trip_id") == [1, 2]
    assert values(LOCATION_DAILY.read(lake)) == [(on(2), 1, 1, 10)]


def test_hourly_summary_includes_late_rows_and_deduplicates_versions(
    lake, deliver, deliver_with_replay
):
    deliver_with_replay(jobs.summarize_hourly, "trips", trip(1), trip(1, 40))
    late_rows = [trip(1, load_date=on(60)), trip(2, modified_date=at(1, 12, 59))]
    deliver(jobs.summarize_hourly, "trips", *late_rows)
    assert values(jobs.HOURLY_SLICES.read(lake)) == [
        (at(1), at(1, 13), 3, 2, at(1, 12, 59)),
        (at(40), at(40, 13), 1, 1, at(40)),
    ]


def test_replica_ignores_stale_changes(lake, deliver, deliver_with_replay):
    deliver_with_replay(
        jobs.apply_changes,
        "trip_changes",
        change_record(5, "D", 1),
        change_record(6, "U", 2),
    )
    deliver(
        jobs.apply_changes,
        "trip_changes",
        change_record(1, "I", 1),
        change_record(2, "D", 2),
    )
    assert values(TripReplica(lake).read(), "trip_id", "change_version") == [(2, 6)]


def test_replayed_batch_is_quarantined_logged_and_alerted_once(
    lake, deliver, deliver_with_replay
):
    rules = [null_check("driver_id")]
    job = partial(jobs.check_quality, table="trips", rules=rules)
    deliver_with_replay(job, "trips", trip(1), *[trip(2, driver_id=None)] * 2)
    deliver(job, "trips", trip(3))
    assert values(jobs.quality_totals(lake, "trips", rules)) == [
        (rules[0].name, 4, 2, 2, 50)
    ]
    assert alert_log(lake).read().count() == 1


def test_running_stream_processes_new_files(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    trips_stream = read_file_stream(spark, str(input_dir), "trips")
    query = jobs.upsert_silver(trips_stream, lake, TRIPS, interval="1 second")
    try:
        for trip_id in (1, 2):
            make_dataframe(spark, "trips", trip(trip_id)).write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
            assert stored(lake)("trips").count() == trip_id
    finally:
        query.stop()
