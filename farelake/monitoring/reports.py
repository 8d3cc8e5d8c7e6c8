"""Operational reports over the run, job and quality audit logs."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from farelake.functions.numbers import ratio
from farelake.functions.times import period_start, seconds_between, timestamp
from farelake.monitoring.audit import FAILED, RUNNING, SUCCEEDED
from farelake.operators.dedup import latest_per_key
from farelake.operators.joins import flag_keys, union_all
from farelake.operators.ranking import with_row_number

# Retry limits and per-attempt timeouts by step. Unlisted steps are not retried.
MAX_RETRIES = {"table_ingest": 3, "cleanse": 2, "build_marts": 2}
TIMEOUT_MINUTES = {"table_ingest": 120, "cleanse": 90}
DEFAULT_TIMEOUT_MINUTES = 720


def run_trace(
    run_audit: DataFrame, job_audit: DataFrame, quality_audit: DataFrame
) -> DataFrame:
    """Return each audit entry as a numbered step of its run, flagging runs with a failure."""
    attempts = _union_attempt_logs(run_audit, job_audit)
    rule_checks = quality_audit.selectExpr(
        "'quality' AS audit_log",
        "3 AS log_order",
        "audit_id",
        "run_id",
        "execution_datetime AS event_time",
        "rule_name AS step_name",
        "checked_table AS target",
        "IF(records_failed > 0, severity, 'Passed') AS outcome",
        "records_checked AS records",
    )
    steps = attempts.withColumnsRenamed(
        {"start_time": "event_time", "run_status": "outcome"}
    )
    steps = union_all([steps.select(rule_checks.columns), rule_checks])
    failed_runs = (
        attempts.filter(col("run_status") == FAILED).select("run_id").distinct()
    )
    numbered_steps = with_row_number(
        steps, "step_no", ["run_id"], ["event_time", "log_order", "audit_id"]
    )
    return flag_keys(numbered_steps, failed_runs, "run_has_failure").select(
        "audit_log",
        "audit_id",
        "run_id",
        "step_no",
        "event_time",
        "step_name",
        "target",
        "outcome",
        "records",
        "run_has_failure",
    )


def failure_summary(run_audit: DataFrame, job_audit: DataFrame) -> DataFrame:
    """Summarize outcomes, durations and the latest error per load or job, target and month."""
    status = col("run_status")
    is_failed = status == FAILED
    duration_seconds = when(
        status == SUCCEEDED, seconds_between("start_time", "end_time")
    )
    last_failure = F.max(
        when(is_failed, struct("start_time", "audit_id", "error_message"))
    )
    return (
        _union_attempt_logs(run_audit, job_audit)
        .fillna({"target": "none"})
        .groupBy(
            "audit_log",
            "step_name",
            "target",
            period_start("start_time", "month").alias("month_start"),
        )
        .agg(
            count("*").alias("attempts"),
            count_if(status == SUCCEEDED).alias("succeeded"),
            count_if(is_failed).alias("failed"),
            count_if(status == RUNNING).alias("running"),
            count_distinct(when(is_failed, col("run_id"))).alias("failed_runs"),
            avg(duration_seconds).alias("avg_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
            last_failure["error_message"].alias("last_error"),
        )
    )


def unresolved_steps(
    run_audit: DataFrame, job_audit: DataFrame, as_of: datetime
) -> DataFrame:
    """Return steps whose latest attempt failed or timed out, with the reason in ``state``.

    A step is ``timed_out`` if it is still running past its timeout at ``as_of``; no alert covers
    this case. A failed step is ``retry_due`` or ``out_of_retries``. Duplicate log entries for the
    same attempt are counted once.
    """
    latest = F.max(
        struct("start_time", "end_time", "audit_id", "run_status", "error_message")
    )
    status = col("latest.run_status")
    start_time = col("latest.start_time")
    timeout_minutes = _lookup_step_setting(TIMEOUT_MINUTES, DEFAULT_TIMEOUT_MINUTES)
    exceeds_timeout = (
        seconds_between(start_time, timestamp(as_of)) > timeout_minutes * 60
    )
    state = (
        when((status == RUNNING) & exceeds_timeout, "timed_out")
        .when(
            (status == FAILED)
            & (col("attempts") > _lookup_step_setting(MAX_RETRIES, 0)),
            "out_of_retries",
        )
        .when(status == FAILED, "retry_due")
    )
    step_keys = ["run_id", "step_name", "target"]
    return (
        _union_attempt_logs(run_audit, job_audit)
        .groupBy(*step_keys)
        .agg(count_distinct("start_time").alias("attempts"), latest.alias("latest"))
        .select(
            *step_keys,
            "attempts",
            start_time,
            "latest.error_message",
            state.alias("state"),
        )
        .filter("state IS NOT NULL")
    )


def row_count_reconciliation(run_audit: DataFrame, job_audit: DataFrame) -> DataFrame:
    """Reconcile source, Bronze and Silver row counts per run and source table."""
    is_successful = col("run_status") == SUCCEEDED
    keys = ["run_id", "target_table"]
    attempt_order = ["start_time", "audit_id"]
    ingest_runs = run_audit.filter(
        is_successful & (col("flow_name") == "table_ingest") & isnotnull("source_table")
    ).withColumn("target_table", concat(lit("silver_"), "source_table"))
    cleanse_jobs = latest_per_key(job_audit.filter(is_successful), keys, attempt_order)
    verdict_sql = """
        CASE WHEN records_read IS NULL OR records_written IS NULL THEN 'COUNT_MISSING'
             WHEN records_read <> records_written THEN 'BRONZE_ROWCOUNT_MISMATCH'
             WHEN records_processed IS NULL THEN 'SILVER_MISSING'
             WHEN records_processed <> records_written THEN 'SILVER_MISMATCH'
             ELSE 'OK' END"""
    return (
        latest_per_key(ingest_runs, keys, attempt_order)
        .join(cleanse_jobs.select(*keys, "records_processed"), keys, "left")
        .select(
            "run_id",
            "source_table",
            "records_read",
            "records_written",
            "records_processed",
        )
        .withColumn("verdict", expr(verdict_sql))
    )


def quality_score_trend(quality_audit: DataFrame) -> DataFrame:
    """Return each rule's daily score, worst execution score and previous check date's score."""
    rule_keys = ["layer_name", "checked_table", "rule_name"]
    rule_window = Window.partitionBy(*rule_keys).orderBy("check_date")
    return (
        quality_audit.groupBy(
            *rule_keys, to_date("execution_datetime").alias("check_date")
        )
        .agg(
            count("*").alias("executions"),
            F.sum("records_checked").alias("records_checked"),
            F.sum("records_failed").alias("records_failed"),
            _unrounded_score(F.sum("records_checked"), F.sum("records_failed")).alias(
                "score"
            ),
            F.min(
                _unrounded_score(col("records_checked"), col("records_failed"))
            ).alias("worst_score"),
        )
        .withColumn("previous_score", lag("score").over(rule_window))
    )


def _lookup_step_setting(settings: Mapping[str, int], default: int) -> Column:
    cases = (when(col("step_name") == name, value) for name, value in settings.items())
    return coalesce(*cases, lit(default))


def _unrounded_score(checked_count: Column, failed_count: Column) -> Column:
    return coalesce(
        ratio((checked_count - failed_count) * 100.0, checked_count), lit(100.0)
    )


def _union_attempt_logs(run_audit: DataFrame, job_audit: DataFrame) -> DataFrame:
    """Union the run and job audit logs under a common schema."""
    common_columns = [
        "audit_id",
        "run_id",
        "start_time",
        "end_time",
        "run_status",
        "error_message",
    ]
    runs = run_audit.selectExpr(
        *common_columns,
        "'run' AS audit_log",
        "1 AS log_order",
        "flow_name AS step_name",
        "source_table AS target",
        "records_read AS records",
    )
    jobs = job_audit.selectExpr(
        *common_columns,
        "'job' AS audit_log",
        "2 AS log_order",
        "job_name AS step_name",
        "target_table AS target",
        "records_processed AS records",
    )
    return runs.unionByName(jobs)
