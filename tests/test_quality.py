"""Tests for data quality rules, scoring, the quality gate and quarantine replay."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from farelake.monitoring.alerts import alert_log
from farelake.monitoring.audit import audit_log
from farelake.quality import gate, rules
from farelake.quality.checks import RULE_NAME, failing_rows, profile, score_by_group
from farelake.quality.replay import replay_quarantine
from farelake.quality.suites import amount_rules, trip_rules
from farelake.quality.volume import volume_anomalies
from farelake.silver.entities import PAYMENTS, TRIPS
from farelake.silver.tables import SilverTable
from farelake.sources.lake import GOLD, QUARANTINE
from farelake.sources.readers import records_to_dataframe
from tests.compare import column, values
from tests.rows import (
    MemorySource,
    at,
    customer,
    driver,
    make_dataframe,
    on,
    payment,
    trip,
)


@pytest.fixture
def standard_rules(spark):
    parent_source = MemorySource(
        spark, drivers=[driver(1), driver(1)], customers=[customer(1)]
    )
    return trip_rules(parent_source.read, as_of=at(5))


def decision(correction_id, trip_code, action, day=1, **corrected_fields):
    metadata = {
        "correction_id": correction_id,
        "trip_code": trip_code,
        "decided_at": at(day),
    }
    return {**metadata, "decision": action, **corrected_fields}


@pytest.mark.usefixtures("both_plans")
def test_each_rule_flags_exactly_the_violating_rows(spark, standard_rules):
    trips_df = make_dataframe(
        spark,
        "trips",
        trip(1, fare_amount=1000.0, pickup_datetime=at(5)),
        trip(2, fare_amount=None, pickup_datetime=datetime(2015, 1, 1)),
        trip(3, fare_amount=1000.01),
        trip(4, pickup_datetime=at(5, 12, 1)),
        trip(5, driver_id=None),
        trip(6, customer_id=9),
        *[trip(7)] * 2,
        *[trip(8, trip_code=None)] * 2,
    )
    assert values(failing_rows(trips_df, standard_rules), "trip_id", RULE_NAME) == [
        (3, "RangeCheck_fare_amount"),
        (4, "DateValidityCheck_pickup_datetime"),
        (5, "NullCheck_driver_id"),
        (5, "ReferentialCheck_driver_id"),
        (6, "ReferentialCheck_customer_id"),
        *[(7, "DuplicateCheck_trip_code")] * 2,
    ]


def test_unbounded_range_check_passes_all_rows(spark):
    assert failing_rows(spark.range(-5, 5), [rules.range_check("id")]).isEmpty()


def test_rule_names_must_be_unique(spark):
    with pytest.raises(ValueError, match="distinct names"):
        failing_rows(spark.range(1), [rules.null_check("id")] * 2)


def test_sum_score_counts_every_rule_violation_per_row(spark, standard_rules):
    trips_df = make_dataframe(
        spark, "trips", trip(1), trip(2, driver_id=None, customer_id=None)
    )
    scores_df = score_by_group(trips_df, standard_rules, "load_date")
    assert values(scores_df, "sum_score", "row_score") == [(-100, 50)]


def test_profile_reports_most_frequent_invalid_value_and_breaks_ties_alphabetically(
    spark,
):
    statuses = ["lost", " LOST", "held", "Held", "completed ", "Completed\t"]
    trips_df = make_dataframe(
        spark, "trips", *(trip(1, trip_status=status) for status in statuses)
    )
    rule = rules.accepted_values_check("trip_status", ["COMPLETED"])
    (result,) = profile(trips_df, [rule], "Bronze", "trips").results
    assert (result.checked, result.failed, result.top_value) == (6, 5, "HELD")


def test_amount_rules_sum_split_payments_and_exclude_failed_payments(spark):
    split_payments = [payment(1, amount=4.0), payment(9, trip_id=1, amount=6.0)]
    payments_df = make_dataframe(
        spark, "payments", *split_payments, payment(2, payment_status="Failed")
    )
    trips_df = make_dataframe(
        spark, "trips", trip(1), trip(2), trip(3, trip_status="NoShow", tip_amount=None)
    )
    failures_df = failing_rows(
        TRIPS.cleanse(trips_df), amount_rules(PAYMENTS.cleanse(payments_df))
    )
    expected = [(2, "TotalMatchesPayments"), (3, "TotalMatchesParts")]
    assert values(failures_df, "trip_id", RULE_NAME) == expected


def test_quality_gate_rerun_is_idempotent_and_preserves_other_runs(
    spark, lake, standard_rules
):
    trips_df = make_dataframe(spark, "trips", trip(1), trip(2), trip(3, driver_id=9))
    for run_id in ("monday", "tuesday", "tuesday"):
        report = gate.run_gate(
            lake, trips_df, standard_rules, run_id, "Silver", "trips"
        )
    assert json.loads(report.to_json()) == {"overall_quality_score": 66.67}
    assert column(lake.table(QUARANTINE, "trips").read(), gate.RUN_ID) == [
        "monday",
        "tuesday",
    ]
    assert column(alert_log(lake).read(), "run_id") == ["monday", "tuesday"]
    assert audit_log(lake, "quality_audit").read().count() == 2 * 9


def test_quality_gate_in_halt_mode_passes_at_threshold_and_raises_below_it(spark, lake):
    def run_quality_gate(df):
        rule = rules.Rule("NotZero", "Custom", rules.WARNING, col("id") == 0)
        return gate.run_gate(
            lake, df, [rule], "run", "Silver", "ids", mode=gate.GateMode.HALT
        )

    assert [run_quality_gate(spark.range(size)).overall_score for size in (0, 20)] == [
        100,
        95,
    ]
    assert alert_log(lake).read().isEmpty()
    with pytest.raises(gate.QualityBelowThreshold, match="94.74"):
        run_quality_gate(spark.range(19))


@pytest.mark.parametrize("mode, published", [("halt", [1]), ("alert", [1, 2])])
def test_low_quality_day_always_alerts_and_is_not_published_in_halt_mode(
    spark, lake, standard_rules, mode, published
):
    raw_df = make_dataframe(
        spark, "trips", trip(1), trip(2, pickup_datetime=at(2), driver_id=9)
    )
    gate.publish_gated_revenue(
        lake, TRIPS.cleanse(raw_df), standard_rules, "run", mode=mode
    )
    revenue_df = lake.table(GOLD, "gold_daily_revenue").read()
    assert column(revenue_df, "trip_date") == [on(day) for day in published]
    assert column(alert_log(lake).read(), "failure_reason") == [
        "Low score on 2026-03-02"
    ]


def test_quarantine_replay_applies_corrections_idempotently(
    spark, lake, standard_rules
):
    silver = SilverTable(lake, TRIPS)
    silver.refresh(
        make_dataframe(
            spark, "trips", *(trip(n, fare_amount=2e3) for n in range(1, 6))
        ),
        "run",
    )
    gate.quarantine(
        lake, silver.table.read(), standard_rules, "run", "Silver", "silver_trips"
    )
    silver.upsert(
        make_dataframe(spark, "trips", trip(5, 2, total_amount=55.0)), "source fixed it"
    )
    corrections_df = make_dataframe(
        spark,
        "trip_corrections",
        decision(1, "T1", "Replay", day=2, fare_amount=20.0, pickup_datetime=at(3)),
        decision(2, "T1", "WriteOff"),
        decision(3, "T2", "Replay", fare_amount=20.0, driver_id=9),
        decision(4, "T3", "WriteOff"),
        decision(5, "T5", "Replay", fare_amount=20.0),
    )
    for _ in range(2):
        outcomes_df = replay_quarantine(silver, corrections_df, standard_rules, "run")
    assert dict(values(outcomes_df, "trip_id", "outcome")) == {
        1: "replayed",
        2: "still_failing",
        3: "written_off",
        4: "open",
        5: "replayed",
    }
    assert values(silver.table.read(), "trip_id", "trip_date", "total_amount") == [
        (1, on(3), 22),
        *((trip_id, on(1), 10) for trip_id in (2, 3, 4)),
        (5, on(1), 55),
    ]


def test_volume_thresholds_are_exact_and_missing_days_count_as_zero(spark):
    day_8_counts = {
        "tenth": 1,
        "under half": 4,
        "half": 5,
        "double": 20,
        "over": 21,
        "missing": 0,
    }
    records = [
        {"source_table": name, "load_date": on(day)}
        for name, count in day_8_counts.items()
        for day, row_count in enumerate([10] * 7 + [count, 1], start=1)
        for _ in range(row_count)
    ]
    volume_df = volume_anomalies(
        records_to_dataframe(spark, records, "source_table string, load_date date")
    )
    assert dict(
        values(
            volume_df.filter(volume_df.load_date == on(8)), "source_table", "severity"
        )
    ) == {
        "tenth": "Critical",
        "under half": "Warning",
        "half": "OK",
        "double": "OK",
        "over": "Warning",
        "missing": "Critical",
    }
