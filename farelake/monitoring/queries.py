"""Predefined monitoring queries over a directory of audit logs and alert requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.defaults import AS_OF
from farelake.functions.times import timestamp
from farelake.monitoring import alerts, reports
from farelake.monitoring.audit import audit_log
from farelake.sources.lake import Lake
from farelake.sources.readers import read_table


def _read_audit_logs(
    spark: SparkSession, source_dir: str, *log_types: str
) -> list[DataFrame]:
    return [
        read_table(spark, source_dir, f"{log_type}_audit") for log_type in log_types
    ]


def run_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace the steps of each run across the run, job and quality audit logs."""
    return reports.run_trace(
        *_read_audit_logs(spark, source_dir, "run", "job", "quality")
    )


def failure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize outcomes, durations and the latest error for each load and job by month."""
    return reports.failure_summary(*_read_audit_logs(spark, source_dir, "run", "job"))


def unresolved_steps(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return loads and jobs that timed out, are due for a retry or have exhausted their retries."""
    return reports.unresolved_steps(
        *_read_audit_logs(spark, source_dir, "run", "job"), as_of
    )


def row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile logged row counts across source, Bronze and Silver to locate data loss."""
    return reports.row_count_reconciliation(
        *_read_audit_logs(spark, source_dir, "run", "job")
    )


def quality_score_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily scores per quality rule, to detect a decline before the quality gate fails."""
    return reports.quality_score_trend(*_read_audit_logs(spark, source_dir, "quality"))


def alert_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record an alert for every failure and low score in the logs, and return the alert table."""
    lake = Lake.scratch(spark)
    logs = _read_audit_logs(spark, source_dir, "run", "job", "quality")
    alerts.record_alerts(lake, alerts.alerts_from_logs(*logs))
    return alerts.alert_log(lake).read()


def alert_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route alert requests to the outbox or dead-letter log and return each routing result."""
    lake = Lake.scratch(spark)
    alerts.route_to_outbox(lake, read_table(spark, source_dir, "alert_requests"))
    routed = (
        alerts.outbox(lake)
        .read()
        .drop("received_at", "failure_reason", "quality_score")
    )
    invalid = (
        alerts.invalid_requests(lake)
        .read()
        .selectExpr("request_id", "false AS is_valid")
    )
    return invalid.unionByName(
        routed.withColumn("is_valid", lit(True)), allowMissingColumns=True
    )


def alert_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate warnings by day and subject so that they can be reviewed as a single digest."""
    lake = Lake.scratch(spark)
    alerts.route_to_outbox(lake, read_table(spark, source_dir, "alert_requests"))
    return alerts.daily_digest(alerts.outbox(lake).read())


def audit_store_append(
    spark: SparkSession, source_dir: str, split_at: datetime = datetime(2026, 7, 1)
) -> DataFrame:
    """Copy the run log to the control store in two batches, retry the second, and read it back."""
    (entries,) = _read_audit_logs(spark, source_dir, "run")
    run_log = audit_log(Lake.scratch(spark), "run_audit")
    is_recent = col("created_date") >= timestamp(split_at)
    for batch_filter in (~is_recent, is_recent, is_recent):
        run_log.append(entries.filter(batch_filter))
    return run_log.read().select(
        "audit_id",
        "flow_name",
        "run_id",
        "trigger_type",
        "source_table",
        "start_time",
        "end_time",
        "duration_seconds",
        "run_status",
        "records_read",
        "records_written",
        "records_rejected",
        "error_message",
    )
