"""The quality gate: quarantine failing rows, log rule results and enforce the score threshold."""

from collections.abc import Iterable, Sequence
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from farelake import defaults
from farelake.functions.numbers import money_sum
from farelake.functions.times import timestamp, utc_now
from farelake.gold.build import publish
from farelake.monitoring.alerts import LOW_QUALITY, Alert, raise_alerts, record_alerts
from farelake.monitoring.audit import audit_id, audit_log
from farelake.quality.checks import (
    RULE_NAME,
    QualityReport,
    RuleResult,
    failing_rows,
    score_by_group,
)
from farelake.quality.rules import Rule
from farelake.session import run_concurrently
from farelake.sources.lake import QUARANTINE, Lake
from farelake.sources.scratch import materialize
from farelake.sources.table import Table

RUN_ID = "_dq_run_id"


class GateMode(StrEnum):
    """Action on a low score. Both modes alert; ``HALT`` also blocks publishing to Gold."""

    ALERT = "alert"
    HALT = "halt"


class QualityBelowThreshold(RuntimeError):
    """Raised in ``HALT`` mode when the quality score is below the threshold."""


def build_quarantine_rows(
    df: DataFrame, rules: Sequence[Rule], run_id: str
) -> DataFrame:
    """Return each failing row once per failed rule, tagged with the run ID and a timestamp."""
    audit_columns = {RUN_ID: lit(run_id), "_dq_flagged_ts": timestamp(utc_now())}
    return failing_rows(df, rules).withColumns(audit_columns)


def quarantine(
    lake: Lake,
    df: DataFrame,
    rules: Sequence[Rule],
    run_id: str,
    layer: str,
    table: str,
) -> QualityReport:
    """Copy failing rows to the quarantine table and report the failure count per rule.

    Rerunning with the same run ID and rules replaces that run's rows; other runs are unaffected.
    """
    target = lake.table(QUARANTINE, table)
    rule_names = sorted(rule.name for rule in rules)
    observation = Observation()
    count_exprs = (count_if(col(RULE_NAME) == name).alias(name) for name in rule_names)
    observed_df = (
        build_quarantine_rows(df, rules, run_id)
        .hint("rebalance")
        .observe(observation, *count_exprs)
    )
    _delete_unlabelled_rows(
        target, (col(RUN_ID) == run_id) & col(RULE_NAME).isin(rule_names)
    )
    write_batch = partial(
        target.append, observed_df, f"{run_id} {audit_id(*rule_names)}", evolve=True
    )
    _, checked = run_concurrently(lake.spark, write_batch, df.count)
    failures_by_rule = observation.get
    results = [RuleResult(rule, checked, failures_by_rule[rule.name]) for rule in rules]
    return QualityReport(layer, table, checked, results)


def _delete_unlabelled_rows(table: Table, condition: Column) -> None:
    """Delete matching rows that have no batch label to replace them by, e.g. after compaction."""
    if (
        table.exists()
        and (unlabelled := table.snapshot().only(lambda f: f.batch is None)).folders
    ):
        df = unlabelled.read(table.spark)
        if not df.filter(condition).isEmpty():
            table.commit(
                table.stage(df.filter(~condition)), "DELETE", lambda f: bool(f.batch)
            )


def read_quarantined_rows(lake: Lake, table: str, run_id: str) -> DataFrame:
    """Read the rows that a run quarantined for a table. Each appears once per failed rule."""
    return lake.table(QUARANTINE, table).read().filter(col(RUN_ID) == run_id)


def log_reports(lake: Lake, run_id: str, reports: Iterable[QualityReport]) -> None:
    """Write one ``quality_audit`` row per rule. A rerun with identical results adds no rows."""
    now = utc_now()
    entries = [
        {
            "run_id": run_id,
            "layer_name": report.layer,
            "checked_table": report.table,
            "rule_name": result.rule.name,
            "rule_category": result.rule.category,
            "records_checked": result.checked,
            "records_failed": result.failed,
            "severity": result.rule.severity,
        }
        for report in reports
        for result in (*report.results, *report.unscored)
    ]
    for entry in entries:
        entry.update(audit_id=audit_id(*entry.values()), execution_datetime=now)
    audit_log(lake, "quality_audit").record_once(entries)


def run_gate(
    lake: Lake,
    df: DataFrame,
    rules: Sequence[Rule],
    run_id: str,
    layer: str,
    table: str,
    threshold: int = defaults.QUALITY_THRESHOLD,
    mode: GateMode = GateMode.ALERT,
) -> QualityReport:
    """Quarantine failing rows and enforce the threshold, leaving the checked table unchanged."""
    report = quarantine(lake, df, rules, run_id, layer, table)
    return enforce_threshold(lake, report, run_id, threshold, mode)


def enforce_threshold(
    lake: Lake, report: QualityReport, run_id: str, threshold: int, mode: GateMode
) -> QualityReport:
    """Log and return the report. Below the threshold, alert and, in ``HALT`` mode, fail the run."""
    log_reports(lake, run_id, [report])
    if (score := report.overall_score) < threshold:
        raise_alerts(lake, [low_score_alert(report, run_id)], [run_id])
        if GateMode(mode) is GateMode.HALT:
            message = f"{report.table} scored {score}, under the threshold {threshold}"
            raise QualityBelowThreshold(message)
    return report


def low_score_alert(report: QualityReport, run_id: str) -> Alert:
    """Build the alert for a table that scored below the threshold."""
    table, score = report.table, report.overall_score
    return Alert(
        LOW_QUALITY, audit_id(run_id, table, score), run_id, table, quality_score=score
    )


def publish_gated_revenue(
    lake: Lake,
    trips_df: DataFrame,
    rules: Sequence[Rule],
    run_id: str,
    threshold: int = defaults.QUALITY_THRESHOLD,
    mode: GateMode = GateMode.HALT,
) -> DataFrame:
    """Publish ``gold_daily_revenue``, gating each trip date on its percentage of valid rows.

    Each date below the threshold raises an alert and, in ``HALT`` mode, is excluded from Gold.
    Returns each date's score and publish status, joined with its Gold metrics.
    """
    is_completed = col("trip_status") == "COMPLETED"
    daily_df = materialize(
        score_by_group(
            trips_df,
            rules,
            "trip_date",
            count_if(is_completed).alias("completed_trips"),
            money_sum(when(is_completed, col("total_amount"))).alias("revenue"),
        )
    )
    meets_threshold = col("row_score") >= threshold
    should_publish = meets_threshold if GateMode(mode) is GateMode.HALT else lit(True)
    record_alerts(
        lake,
        daily_df.filter(~meets_threshold).select(
            lit(LOW_QUALITY).alias("alert_type"),
            shiftrightunsigned(xxhash64(lit(run_id), "trip_date"), 1).alias("audit_id"),
            lit(run_id).alias("run_id"),
            lit("gold_daily_revenue").alias("source_name"),
            concat(lit("Low score on "), "trip_date").alias("failure_reason"),
            col("row_score").alias("quality_score"),
            timestamp(utc_now()).alias("alert_time"),
        ),
    )
    gold_columns = ["trip_date", "completed_trips", "revenue"]
    gold = publish(
        lake,
        "gold_daily_revenue",
        daily_df.filter(should_publish).select(gold_columns),
        run_id,
    )
    status_df = daily_df.select(
        "trip_date",
        "records_checked",
        "rows_failed",
        "row_score",
        should_publish.alias("published"),
    )
    return status_df.join(gold.read().select(gold_columns), "trip_date", "left")
