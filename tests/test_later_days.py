"""Tests that incremental daily runs match a full rebuild and rewrite only the affected data."""

from datetime import datetime

import pytest

from farelake.bronze.bulk import backfill_history
from farelake.bronze.watermarks import WatermarkControl
from farelake.defaults import LOAD_TIME
from farelake.gold import marts
from farelake.gold.build import MARTS, get_star_schema_builders
from farelake.monitoring.alerts import alert_log
from farelake.monitoring.audit import audit_log
from farelake.plans.daily import DailyRun, catch_up_silver
from farelake.quality.checks import profile
from farelake.quality.gate import quarantine
from farelake.quality.lake_gate import gate_tables
from farelake.quality.rules import null_check
from farelake.quality.suites import silver_rules, trip_rules
from farelake.silver.entities import ENTITIES
from farelake.silver.tables import stored
from farelake.sources.lake import GOLD, QUARANTINE, SILVER
from farelake.versioning import maintenance
from farelake.versioning.rollback import RollbackRefusedError, roll_back
from tests.compare import assert_same_rows, column, values
from tests.rows import (
    MemorySource,
    at,
    customer,
    driver,
    make_dataframe,
    location,
    on,
    payment,
    trip,
)


@pytest.fixture
def source(spark):
    """Return a source with trips on distinct days, one orphaned by driver, one future-dated."""
    return MemorySource(
        spark,
        trips=[
            trip(1, pickup_datetime=at(-5, 3), driver_rating=5.0, pickup_location_id=2),
            trip(2, pickup_datetime=at(-4), driver_id=2),
            trip(3, pickup_datetime=at(-3), driver_rating=3.0, fare_amount=2000.0),
            trip(4, pickup_datetime=at(-2), customer_id=2),
            trip(5, pickup_datetime=at(3, 0)),
            trip(9000, pickup_datetime=at(-1)),
        ],
        payments=[
            payment(1),
            payment(3, processed_datetime=at(-3)),
            payment(9000, payment_method="Wallet", processed_datetime=at(-1)),
        ],
        drivers=[driver(1)],
        customers=[customer(1), customer(2)],
        locations=[
            location(1),
            location(2, zone_name="Quay"),
            location(3, latitude=None),
        ],
    )


def run_day(lake, source, day, **options):
    return DailyRun(lake, source, f"day {day}", on(day), **options).execute()


def snapshots(lake, *layers):
    return {
        table.name: table.snapshot() for layer in layers for table in lake.tables(layer)
    }


def assert_equals_rebuild(lake, source, stages_df, day):
    def rebuild_silver(name):
        return ENTITIES[name].cleanse(source.read(name))

    for name in ENTITIES:
        assert_same_rows(
            stored(lake)(name).select(rebuild_silver(name).columns),
            rebuild_silver(name),
        )
    for name, builder in (MARTS | get_star_schema_builders(on(day))).items():
        expected_df = builder(rebuild_silver).drop("trip_key")
        assert_same_rows(
            lake.table(GOLD, name).read().select(expected_df.columns), expected_df
        )
    rules = trip_rules(rebuild_silver, datetime.combine(on(day), LOAD_TIME))
    expected_score = profile(
        rebuild_silver("trips"), rules, "Silver", "silver_trips"
    ).overall_score
    assert column(stages_df.filter("stage = 'gate'"), "overall_score") == [
        expected_score
    ]


def test_incremental_run_matches_rebuild_and_empty_load_rewrites_no_trips(lake, source):
    WatermarkControl(lake).start()
    run_day(lake, source, 2, with_star=True)
    facts = lake.table(GOLD, "fact_trips")
    initial_snapshot = facts.snapshot()
    source.tables["drivers"].append(driver(2, 2))
    source.tables["customers"].append(customer(7, 2, customer_code="C2"))
    source.tables["trips"] += [
        trip(1, 2, trip_status="Cancelled"),
        trip(6, 2, driver_rating=4.0),
    ]
    source.tables["payments"].append(payment(3, 2, amount=-1.0))
    assert_equals_rebuild(lake, source, run_day(lake, source, 3, with_star=True), 3)
    unchanged_folders = set(initial_snapshot.folders) & set(facts.snapshot().folders)
    assert {folder.partition for folder in unchanged_folders} == {
        str(on(-3)),
        str(on(-1)),
    }
    assert (
        facts.read().select("trip_key").distinct().count() == facts.snapshot().row_count
    )

    maintenance.maintain_lake(lake)
    table_names = [
        "silver_trips",
        "silver_payments",
        "fact_trips",
        "quarantine_silver_trips",
    ]
    tables = [
        lake.tables_by_sql_name()[name] for name in (*table_names, "rejected_locations")
    ]
    snapshots_before = [table.snapshot() for table in tables]
    run_day(lake, source, 4, with_star=True)
    assert [table.snapshot() for table in tables] == snapshots_before


def test_retry_resumes_at_failed_gold_stage_without_double_counting(
    lake, source, monkeypatch
):
    WatermarkControl(lake).start()
    run_day(lake, source, 2)
    source.tables["trips"].append(trip(6, 2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marts, "zone_mart", lambda totals, locations: 1 / 0)
        run_day(lake, source, 3)
    stages_df = (
        run_day(lake, source, 3).select("attempt", "stage", "run_status").distinct()
    )
    assert values(stages_df.filter("attempt = 2 OR stage = 'gold'")) == [
        (1, "gold", "Failed"),
        (2, "gold", "Succeeded"),
    ]
    assert column(lake.table(GOLD, "gold_peak_zones").read(), "pickup_count") == [1, 6]


def test_runs_roll_back_in_reverse_order_and_rows_can_be_reloaded(spark, lake, source):
    control = WatermarkControl(lake)
    control.start()
    run_day(lake, source, 2)
    baseline_snapshots = snapshots(lake, SILVER, GOLD)
    watermarks = control.active()
    source.tables["trips"].append(trip(6, 2, total_amount=0.0))
    run_day(lake, source, 3)
    maintenance.compact(lake.table(SILVER, "silver_trips"), order_by=["driver_id"])
    with pytest.raises(RollbackRefusedError, match="has changed since"):
        roll_back(lake, "day 2")

    assert {"bronze_trips", "silver_trips", "watermark_control"} < set(
        roll_back(lake, "day 3")
    )
    assert roll_back(lake, "day 3") == []
    assert (snapshots(lake, SILVER, GOLD), control.active()) == (
        baseline_snapshots,
        watermarks,
    )
    jobs_df = audit_log(lake, "job_audit").read().filter("run_id = 'day 3'")
    assert set(column(jobs_df, "job_name")) == {"cleanse", "build_marts", "roll_back"}

    source.tables["trips"][-1] = trip(6, 2, total_amount=40.0)
    run_day(lake, source, 4)
    assert sum(column(spark.table("gold_peak_hours"), "revenue")) == 100
    for run_id in ("day 4", "day 2"):
        roll_back(lake, run_id)
    assert not any(
        snapshot.folders for snapshot in snapshots(lake, SILVER, GOLD).values()
    )


def test_quality_gate_checks_all_tables_and_alerts_on_90_percent_volume_drop(
    lake, source
):
    sizes = enumerate([10] * 7 + [1], start=1)
    source.tables["trips"] = [
        trip(100 * day + n, day) for day, size in sizes for n in range(size)
    ]
    source.tables["locations"].append(location(4, latitude=91.0))
    for name in ENTITIES:
        backfill_history(lake, name, source.read(name), on(9))
    catch_up_silver(lake, "load")
    snapshots_before = snapshots(lake, SILVER)
    for _ in range(2):
        reports = gate_tables(lake, silver_rules(stored(lake), at(9)), "gate")
    assert [float(report.overall_score) for report in reports] == [
        100,
        0,
        100,
        100,
        66.67,
    ]
    (volume,) = reports[0].unscored
    assert (volume.checked, volume.failed, volume.rule.severity) == (8, 1, "Critical")
    assert values(alert_log(lake).read(), "source_name", "failure_reason") == [
        ("silver_locations", None),
        ("silver_payments", None),
        ("silver_trips", "The load of 2026-03-09 is far too small"),
    ]
    assert [
        snapshot.row_count for snapshot in snapshots(lake, QUARANTINE).values()
    ] == [0, 0, 1, 3, 0]
    assert audit_log(lake, "quality_audit").read().count() == 21
    assert snapshots(lake, SILVER) == snapshots_before


def test_quarantine_is_idempotent_after_compaction(spark, lake):
    def quarantine_invalid_trip(run_id):
        trips_df = make_dataframe(spark, "trips", trip(1, driver_id=None))
        quarantine(lake, trips_df, [null_check("driver_id")], run_id, "Bronze", "trips")

    table = lake.table(QUARANTINE, "trips")
    for run_id in "abc":
        quarantine_invalid_trip(run_id)
    assert (
        len(maintenance.compact(table, settled_before=datetime.max).snapshot.folders)
        == 2
    )
    quarantine_invalid_trip("a")
    assert column(table.read(), "_dq_run_id") == ["a", "b", "c"]
