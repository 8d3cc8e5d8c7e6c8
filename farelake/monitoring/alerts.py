"""Alert creation, derivation from audit logs, and routing to an outbox table.

This module does not send notifications. A separate delivery service reads the outbox.
"""

from collections.abc import Collection
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    format_string,
    hour,
    lit,
    schema_of_variant,
    struct,
    to_date,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from farelake import defaults
from farelake.functions.numbers import MONEY, quality_score
from farelake.functions.times import iso_weekday, utc_now
from farelake.monitoring.audit import FAILED, AuditLog, audit_log
from farelake.operators.dedup import latest_per_key
from farelake.session import run_concurrently
from farelake.sources.lake import Lake
from farelake.sources.readers import records_to_dataframe
from farelake.sources.schemas import SCHEMAS
from farelake.sources.scratch import materialize, scratch_scope

# Alert types; the first two are critical.
PIPELINE_FAILURE = "PipelineFailure"
JOB_FAILURE = "JobFailure"
LOW_QUALITY = "DataQualityBelowThreshold"

# Maps each JSON payload field to its source alert column.
PAYLOAD_FIELDS = {
    "alertType": "alert_type",
    "pipelineName": "source_name",
    "runId": "run_id",
    "failureReason": "failure_reason",
    "qualityScore": "quality_score",
    "timestamp": "alert_time",
}
REQUIRED_FIELDS = ("alertType", "runId", "timestamp")

# The types that Spark reports for JSON strings and numbers.
_STRING_OR_NUMBER = "STRING|BIGINT|DECIMAL|DOUBLE"

# Subject templates, formatted with the alert type (critical only) and the pipeline name.
CRITICAL_SUBJECT = "[CRITICAL] %s - %s"
WARNING_SUBJECT = "[WARNING] Data Quality Below Threshold - %s"

# Critical alerts page the on-call engineer outside Monday to Friday, 09:00 to 17:00.
BUSINESS_DAYS = range(1, 6)
BUSINESS_HOURS = range(9, 17)

ALERT_SCHEMA = """
    alert_type string, audit_id bigint, run_id string, source_name string, failure_reason string,
    quality_score decimal(22,2), alert_time timestamp_ntz, payload string"""

OUTBOX_SCHEMA = """
    request_id bigint, received_at timestamp_ntz, alert_type string, run_id string,
    severity string, subject string, importance string, post_to_chat boolean,
    page_on_call boolean, failure_reason string, quality_score string"""


class Alert(NamedTuple):
    """An alert raised by a job. ``audit_id`` identifies the event for deduplication."""

    alert_type: str
    audit_id: int
    run_id: str
    source_name: str
    failure_reason: str | None = None
    quality_score: Decimal | None = None


def alert_log(lake: Lake) -> AuditLog:
    """Return the lake's alert log."""
    return audit_log(lake, "alerts", ALERT_SCHEMA, ["alert_type", "audit_id"])


def outbox(lake: Lake) -> AuditLog:
    """Return the outbox of routed alerts pending delivery."""
    return audit_log(lake, "alert_outbox", OUTBOX_SCHEMA, ["request_id"])


def invalid_requests(lake: Lake) -> AuditLog:
    """Return the dead-letter log of invalid alert requests and their payloads."""
    return audit_log(
        lake, "invalid_alert_requests", SCHEMAS["alert_requests"], ["request_id"]
    )


def record_alerts(
    lake: Lake, alerts: DataFrame, run_ids: Collection[str] | None = None
) -> None:
    """Append alerts to the log, each with a JSON payload of its non-null values as strings."""
    payload_columns = [
        (
            col(column).alias(field)
            if column == "alert_time"
            else col(column).cast("string").alias(field)
        )
        for field, column in PAYLOAD_FIELDS.items()
        if column in alerts.columns
    ]
    payload = to_json(
        struct(*payload_columns),
        {
            "ignoreNullFields": "true",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        },
    )
    alert_log(lake).append(alerts.withColumn("payload", payload), run_ids)


def raise_alert(
    lake: Lake,
    alert_type: str,
    event_id: int,
    run_id: str,
    source_name: str,
    failure_reason: str | None = None,
    score: Decimal | None = None,
) -> None:
    """Record an alert unless one of this type already exists for the event."""
    alert = Alert(alert_type, event_id, run_id, source_name, failure_reason, score)
    raise_alerts(lake, [alert], [run_id])


def raise_alerts(
    lake: Lake, alerts: Collection[Alert], run_ids: Collection[str] | None = None
) -> None:
    """Record a small batch of alerts, deduplicating against ``run_ids`` (default: all runs)."""
    if alerts:
        records = [{**alert._asdict(), "alert_time": utc_now()} for alert in alerts]
        record_alerts(
            lake, records_to_dataframe(lake.spark, records, ALERT_SCHEMA), run_ids
        )


def alerts_from_logs(
    run_audit: DataFrame,
    job_audit: DataFrame,
    quality_audit: DataFrame,
    gated_table: str = "silver_trips",
    threshold: int = defaults.QUALITY_THRESHOLD,
) -> DataFrame:
    """Build one alert per failed run or job, and per run whose gated table is below threshold."""
    failure_alerts = _failures(run_audit, PIPELINE_FAILURE, "flow_name").unionByName(
        _failures(job_audit, JOB_FAILURE, "job_name")
    )
    rule_results = latest_per_key(
        quality_audit.filter(col("checked_table") == gated_table),
        ["run_id", "rule_name"],
        ["execution_datetime", "audit_id"],
    )
    score = quality_score(F.max("records_checked"), F.sum("records_failed")).cast(MONEY)
    quality_alerts = (
        rule_results.groupBy("run_id")
        .agg(
            score.alias("quality_score"),
            F.max("audit_id").alias("audit_id"),
            F.max("execution_datetime").alias("alert_time"),
        )
        .filter(col("quality_score") < threshold)
        .withColumns(
            {"alert_type": lit(LOW_QUALITY), "source_name": lit("daily_master")}
        )
    )
    return failure_alerts.unionByName(quality_alerts, allowMissingColumns=True)


def _failures(audit_df: DataFrame, alert_type: str, name_column: str) -> DataFrame:
    return audit_df.filter(col("run_status") == FAILED).select(
        lit(alert_type).alias("alert_type"),
        "audit_id",
        "run_id",
        col(name_column).alias("source_name"),
        col("error_message").alias("failure_reason"),
        coalesce("end_time", "start_time").alias("alert_time"),
    )


def route_alerts(requests: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the routing columns, which are only meaningful for valid requests."""
    parsed_df = requests.withColumn("_json", _parse_json_strict("payload")).withColumns(
        {field: _get_json_field("_json", field) for field in PAYLOAD_FIELDS}
    )
    is_critical = col("alertType").isin(PIPELINE_FAILURE, JOB_FAILURE)
    pipeline_name = coalesce("pipelineName", lit(""))
    on_business_day = iso_weekday("received_at").isin(*BUSINESS_DAYS)
    in_business_hours = on_business_day & hour("received_at").isin(*BUSINESS_HOURS)
    has_required_fields = expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in REQUIRED_FIELDS)
    )
    return parsed_df.select(
        *requests.columns,
        has_required_fields.alias("is_valid"),
        col("alertType").alias("alert_type"),
        col("runId").alias("run_id"),
        when(is_critical, "CRITICAL").otherwise("WARNING").alias("severity"),
        when(is_critical, format_string(CRITICAL_SUBJECT, "alertType", pipeline_name))
        .otherwise(format_string(WARNING_SUBJECT, pipeline_name))
        .alias("subject"),
        when(is_critical, "High").otherwise("Normal").alias("importance"),
        is_critical.alias("post_to_chat"),
        (is_critical & ~in_business_hours).alias("page_on_call"),
        col("failureReason").alias("failure_reason"),
        _get_json_field("_json", "qualityScore", _STRING_OR_NUMBER).alias(
            "quality_score"
        ),
    )


def route_to_outbox(lake: Lake, requests: DataFrame) -> None:
    """Idempotently append valid requests to the outbox and the rest to the dead-letter log."""
    with scratch_scope(lake.spark):
        routed_df = materialize(route_alerts(requests))
        run_concurrently(
            lake.spark,
            lambda: outbox(lake).append(routed_df.filter("is_valid")),
            lambda: invalid_requests(lake).append(routed_df.filter("NOT is_valid")),
        )


def route_raised_alerts(lake: Lake) -> None:
    """Idempotently route the alerts raised by the lake's own jobs to the outbox."""
    alerts_df = alert_log(lake).read()
    request_id = xxhash64("alert_type", "audit_id").alias("request_id")
    received_at = col("alert_time").alias("received_at")
    route_to_outbox(lake, alerts_df.select(request_id, received_at, "payload"))


def daily_digest(routed_df: DataFrame) -> DataFrame:
    """Aggregate routed warnings (non-paging alerts) by day and subject."""
    return (
        routed_df.filter("severity = 'WARNING'")
        .groupBy(to_date("received_at").alias("digest_date"), "subject")
        .agg(
            count("*").alias("alert_count"),
            count_distinct("run_id").alias("run_count"),
            F.min(col("quality_score").try_cast(MONEY)).alias("lowest_score"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def _parse_json_strict(column: str) -> Column:
    """Parse a string column as JSON, returning null for malformed input.

    Spark's parser ignores trailing content after the first value. Requiring the text to parse
    when wrapped in both an array and an object rejects such input.
    """
    as_array = try_parse_json(concat(lit("["), column, lit("]")))
    as_object = try_parse_json(concat(lit('{"value":'), column, lit("}")))
    return when(as_array.isNotNull(), try_variant_get(as_object, "$.value", "variant"))


def _get_json_field(column: str, name: str, type_pattern: str = "STRING") -> Column:
    """Return a top-level field as a string if its type matches ``type_pattern``, else null."""
    field = try_variant_get(column, f"$.{name}", "variant")
    return when(
        schema_of_variant(field).rlike(f"^({type_pattern})"), field.cast("string")
    )
