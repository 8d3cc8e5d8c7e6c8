"""Tests for audit logs and alerts. Payloads and errors are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from farelake.monitoring import alerts
from farelake.monitoring.audit import audit_log, run_job
from farelake.monitoring.reports import unresolved_steps
from farelake.operators.merge import RowCounts
from tests.compare import column, values
from tests.rows import at, make_dataframe

MONDAY_NOON = datetime(2026, 3, 2, 12)
FAILURE_ALERT = {"alertType": "JobFailure", "runId": "r1", "timestamp": "now"}


def requests(spark, payloads, timestamps=None):
    received_timestamps = timestamps or [MONDAY_NOON] * len(payloads)
    records = [
        {"request_id": request_id, "received_at": received_at, "payload": payload}
        for request_id, (payload, received_at) in enumerate(
            zip(payloads, received_timestamps)
        )
    ]
    return make_dataframe(spark, "alert_requests", *records)


def test_payload_must_be_single_json_object_with_required_string_fields(spark):
    payload = json.dumps(FAILURE_ALERT)
    valid = [
        payload,
        f" {payload}\n",
        json.dumps({**FAILURE_ALERT, "extra": {"runId": [1e300]}}),
    ]
    invalid = [
        None,
        "",
        payload[:-1],
        f"{payload} trailing",
        f"{payload},{payload}",
        f'{payload},"other":1',
        f"[{payload}]",
        payload.replace('"', "'"),
        payload.replace("runId", "RUNID"),
        json.dumps({**FAILURE_ALERT, "runId": 7}),
        json.dumps({**FAILURE_ALERT, "timestamp": None}),
        json.dumps({"nested": FAILURE_ALERT}),
    ]
    routed_df = alerts.route_alerts(requests(spark, valid + invalid))
    assert column(routed_df.filter("is_valid"), "payload") == sorted(valid)


def test_critical_alerts_page_only_outside_business_hours(spark):
    friday_times = [(8, 59), (9, 0), (16, 59), (17, 0)]
    timestamps = [
        *(datetime(2026, 3, 6, *time) for time in friday_times),
        datetime(2026, 3, 7, 12),
    ]
    routed_df = alerts.route_alerts(
        requests(spark, [json.dumps(FAILURE_ALERT)] * 5, timestamps)
    )
    page_flags = [
        should_page
        for _, should_page in values(routed_df, "request_id", "page_on_call")
    ]
    assert page_flags == [True, False, False, True, True]


def test_routing_to_outbox_and_invalid_table_is_idempotent(spark, lake):
    requests_df = requests(
        spark, [json.dumps({**FAILURE_ALERT, "failureReason": 'a\n"b"'}), "{"]
    )
    for _ in range(2):
        alerts.route_to_outbox(lake, requests_df)
    outbox_rows = values(alerts.outbox(lake).read(), "subject", "failure_reason")
    assert outbox_rows == [("[CRITICAL] JobFailure - ", 'a\n"b"')]
    assert column(alerts.invalid_requests(lake).read(), "payload") == ["{"]


def test_raised_alerts_are_routed_and_warnings_appear_in_daily_digest(
    lake, monkeypatch
):
    monkeypatch.setattr(alerts, "utc_now", lambda: MONDAY_NOON)
    alerts.raise_alert(
        lake, alerts.LOW_QUALITY, 1, "r1", "nightly", score=Decimal("91.50")
    )
    (payload,) = column(alerts.alert_log(lake).read(), "payload")
    assert "failureReason" not in json.loads(payload)
    alerts.raise_alert(
        lake, alerts.LOW_QUALITY, 2, "r1", "nightly", score=Decimal("93.00")
    )
    alerts.raise_alert(lake, alerts.JOB_FAILURE, 2, "r1", "nightly", "disk full")
    for _ in range(2):
        alerts.route_raised_alerts(lake)
    outbox_df = alerts.outbox(lake).read()
    assert column(outbox_df, "severity") == ["CRITICAL", "WARNING", "WARNING"]
    digest_df = alerts.daily_digest(outbox_df)
    assert values(digest_df, "subject", "alert_count", "run_count", "lowest_score") == [
        ("[WARNING] Data Quality Below Threshold - nightly", 2, 1, Decimal("91.50"))
    ]


def test_run_job_logs_every_table_before_raising(lake):
    def fail():
        raise OSError("disk full")

    tasks = {"first": fail, "second": lambda: RowCounts(processed=3)}
    with pytest.raises(OSError, match="disk full"):
        run_job(lake, "run", "cleanse", ("Bronze", "Silver"), tasks)
    audit_df = audit_log(lake, "job_audit").read()
    assert values(
        audit_df, "target_table", "run_status", "records_processed", "error_message"
    ) == [
        ("first", "Failed", None, "OSError: disk full"),
        ("second", "Succeeded", 3, None),
    ]


def test_step_is_unresolved_until_latest_attempt_succeeds(spark):
    attempts = {
        "recovered": [(1, "Failed"), (2, "Succeeded")],
        "logged twice": [(1, "Failed"), (2, "Failed"), (2, "Failed")],
        "exhausted": [(1, "Failed"), (2, "Failed"), (3, "Failed")],
        "hanging": [(2, "Running")],
        "at the limit": [(3, "Running")],
    }
    entries = [
        {
            "job_name": "cleanse",
            "run_id": run_id,
            "start_time": at(1, hour),
            "run_status": status,
        }
        for run_id, outcomes in attempts.items()
        for hour, status in outcomes
    ]
    logs = make_dataframe(spark, "run_audit"), make_dataframe(
        spark, "job_audit", *entries
    )
    assert values(
        unresolved_steps(*logs, as_of=at(1, 4, 30)), "run_id", "attempts", "state"
    ) == [
        ("exhausted", 3, "out_of_retries"),
        ("hanging", 1, "timed_out"),
        ("logged twice", 2, "retry_due"),
    ]


def test_routing_accepts_string_or_numeric_quality_score(spark, lake):
    warning = {**FAILURE_ALERT, "alertType": alerts.LOW_QUALITY}
    payloads = [
        json.dumps({**warning, "qualityScore": score})
        for score in ("93.5", 91.5, 92, [1])
    ]
    alerts.route_to_outbox(lake, requests(spark, payloads))
    outbox_df = alerts.outbox(lake).read()
    assert column(outbox_df, "quality_score") == ["91.5", "92", "93.5", None]
    assert column(alerts.daily_digest(outbox_df), "lowest_score") == [Decimal("91.50")]
