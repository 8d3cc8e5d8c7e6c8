"""Quality gates for stored tables: a daily incremental trip check and a full check of all tables."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql.functions import col, collect_list, count, count_if, lit, when

from farelake import defaults
from farelake.bronze.ingest import read_bronze
from farelake.monitoring.alerts import LOW_QUALITY, Alert, raise_alerts
from farelake.monitoring.audit import audit_id
from farelake.quality import gate
from farelake.quality.checks import RULE_NAME, QualityReport, RuleResult
from farelake.quality.rules import CRITICAL, WARNING, Rule
from farelake.quality.suites import trip_rules
from farelake.quality.volume import volume_anomalies
from farelake.session import parallel_map
from farelake.silver.entities import ENTITIES, TRIPS
from farelake.silver.staleness import find_stale_trips
from farelake.silver.tables import stored
from farelake.sources.lake import CONTROL, QUARANTINE, SILVER, Lake
from farelake.sources.scratch import materialize, release_materialized

# Sources with a roughly constant daily row count.
VOLUME_CHECKED_SOURCES = ("trips", "payments")


def check_changed_trips(lake: Lake, run_id: str, as_of: datetime) -> QualityReport:
    """Score all Silver trips by the standard rules, checking only the dates that may have changed.

    Failure counts are persisted per date. A row already quarantined for a rule is not quarantined
    again for that rule. The duplicate check on trip codes covers only the checked trips, since an
    upsert cannot store the same code twice.
    """
    counts_table = lake.table(CONTROL, "trip_failures_by_date")
    quarantine_table = lake.table(QUARANTINE, TRIPS.table_name)
    rules = trip_rules(stored(lake), as_of)
    stale = find_stale_trips(lake, counts_table, ["driver_id", "customer_id"], as_of)
    if stale.dates != set():
        failing_df = new_failures_df = materialize(
            gate.build_quarantine_rows(stale.rows, rules, run_id)
        )
        if quarantine_table.exists():
            join_keys = [*TRIPS.keys, *TRIPS.order_by, RULE_NAME]
            new_failures_df = failing_df.join(
                quarantine_table.read().select(join_keys), join_keys, "left_anti"
            )
        quarantine_table.append(new_failures_df.hint("rebalance"), evolve=True)
        counts_df = failing_df.groupBy("trip_date", RULE_NAME).count()
        if stale.dates:
            is_stale = col("trip_date").cast("string").isin(*filter(None, stale.dates))
            counts_df = counts_df.unionByName(counts_table.read().filter(~is_stale))
        counts_table.overwrite(counts_df.hint("rebalance"), marks=stale.marks)
        release_materialized(failing_df)

    failures_by_rule = dict(
        counts_table.read().groupBy(RULE_NAME).sum("count").collect()
    )
    checked = lake.table(SILVER, TRIPS.table_name).snapshot().row_count
    results = [
        RuleResult(rule, checked, failures_by_rule.get(rule.name, 0)) for rule in rules
    ]
    return QualityReport("Silver", TRIPS.table_name, checked, results)


def gate_tables(
    lake: Lake,
    rules: Mapping[str, Sequence[Rule]],
    run_id: str,
    threshold: int = defaults.QUALITY_THRESHOLD,
    volume_checked_sources: Collection[str] = VOLUME_CHECKED_SOURCES,
) -> list[QualityReport]:
    """Check each entity's full Silver table against its ``rules``. Reruns are idempotent.

    Each table is quarantined and scored separately, with an alert if it is below the threshold.
    ``volume_checked_sources`` also get a daily volume check on Bronze. That check does not affect
    the score, but raises one alert per critical day.
    """
    silver, alerts = stored(lake), []

    def check_table(name: str) -> QualityReport:
        table = ENTITIES[name].table_name
        report = gate.quarantine(
            lake, silver(name), rules[name], run_id, "Silver", table
        )
        if report.overall_score < threshold:
            alerts.append(gate.low_score_alert(report, run_id))
        if name not in volume_checked_sources:
            return report
        volume_result, critical_days = _check_volume(lake, name)
        for day in critical_days:
            reason = f"The load of {day} is far too small"
            alerts.append(
                Alert(LOW_QUALITY, audit_id(table, day), run_id, table, reason)
            )
        return replace(report, unscored=[volume_result])

    reports = parallel_map(lake.spark, check_table, rules)
    gate.log_reports(lake, run_id, reports)
    raise_alerts(lake, alerts)
    return reports


def _check_volume(lake: Lake, name: str) -> tuple[RuleResult, list[date]]:
    """Return the volume check result (counting days, not rows) and the critical load dates."""
    daily_df = volume_anomalies(
        read_bronze(lake, name).withColumn("source_table", lit(name))
    )
    is_anomaly = col("severity") != "OK"
    critical_days_expr = collect_list(
        when(col("severity") == CRITICAL, col("load_date"))
    )
    totals_df = daily_df.agg(count("*"), count_if(is_anomaly), critical_days_expr)
    checked, failed, critical_days = totals_df.first()
    severity = CRITICAL if critical_days else WARNING
    rule = Rule(
        "VolumeCheck_load_date", "Volume", severity, is_anomaly, column="load_date"
    )
    return RuleResult(rule, checked, failed), critical_days
