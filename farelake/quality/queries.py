"""Predefined data quality jobs that run on a directory of raw extracts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.bronze.bulk import backfill_history
from farelake.defaults import AS_OF, QUALITY_THRESHOLD, RUN_DATE, RUN_ID
from farelake.functions.numbers import MONEY, PERCENT
from farelake.monitoring.alerts import alert_log
from farelake.operators.joins import union_all
from farelake.quality import gate, suites
from farelake.quality.checks import (
    OBSERVED,
    RULE_NAME,
    SEVERITY,
    QualityReport,
    profile,
    score_by_group,
)
from farelake.quality.keys import check_foreign_keys, quarantine_duplicates
from farelake.quality.lake_gate import VOLUME_CHECKED_SOURCES, gate_tables
from farelake.quality.replay import CORRECTABLE_COLUMNS, replay_quarantine
from farelake.quality.rules import Rule
from farelake.quality.volume import volume_anomalies
from farelake.session import parallel_map
from farelake.silver.entities import ENTITIES, TRIPS
from farelake.silver.tables import (
    SilverTable,
    make_cleansing_reader,
    load_silver,
    stored,
)
from farelake.sources.lake import Lake
from farelake.sources.readers import FolderSource, read_table, records_to_dataframe
from farelake.sources.schemas import SOURCE_TABLES, SourceTable

_RULE_RESULTS_SCHEMA = f"""rule_name string, rule_category string, severity string, records_checked bigint,
    records_failed bigint, rule_score {PERCENT}, overall_score {PERCENT}"""


def _gate_trips(lake: Lake, source_dir: str, run_id: str) -> QualityReport:
    silver = make_cleansing_reader(lake.spark, source_dir)
    rules = suites.trip_rules(silver, AS_OF)
    return gate.run_gate(lake, silver("trips"), rules, run_id, "Silver", "silver_trips")


def _profile_bronze(
    spark: SparkSession,
    source_dir: str,
    suite: Callable[[SourceTable], list[Rule]],
    run_id: str,
) -> list[QualityReport]:
    """Profile every raw table for which the suite has rules, and log the results."""
    rules = {
        name: table_rules
        for name, table in SOURCE_TABLES.items()
        if (table_rules := suite(table))
    }
    reports = parallel_map(
        spark,
        lambda name: profile(
            read_table(spark, source_dir, name), rules[name], "Bronze", name
        ),
        rules,
    )
    gate.log_reports(Lake.scratch(spark), run_id, reports)
    return reports


def _rule_results(report: QualityReport, **extra_fields) -> list[dict]:
    return [
        {
            "checked_table": report.table,
            "rule_name": result.rule.name,
            "rule_category": result.rule.category,
            "severity": result.rule.severity,
            "records_checked": result.checked,
            "records_failed": result.failed,
            "rule_score": result.score,
            "overall_score": report.overall_score,
            **extra_fields,
        }
        for result in (*report.results, *report.unscored)
    ]


def quality_gate_run(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Run the gate on the Silver trips and return each rule's result and the overall score."""
    report = _gate_trips(Lake.scratch(spark), source_dir, run_id)
    results = _rule_results(report, alert=report.overall_score < QUALITY_THRESHOLD)
    return records_to_dataframe(
        spark, results, f"{_RULE_RESULTS_SCHEMA}, alert boolean"
    )


def quality_gate_all_tables(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Load all five Silver tables, run the gate on each, and check daily load volumes."""
    lake = Lake.scratch(spark)
    raw_dfs = {name: read_table(spark, source_dir, name) for name in ENTITIES}
    parallel_map(
        spark,
        lambda name: backfill_history(lake, name, raw_dfs[name], RUN_DATE),
        VOLUME_CHECKED_SOURCES,
    )
    load_silver(lake, raw_dfs, "initial-load")
    reports = gate_tables(lake, suites.silver_rules(stored(lake), AS_OF), run_id)
    alert_counts = dict(alert_log(lake).read().groupBy("source_name").count().collect())
    results = [
        result
        for report in reports
        for result in _rule_results(
            report, alert_count=alert_counts.get(report.table, 0)
        )
    ]
    schema = f"checked_table string, {_RULE_RESULTS_SCHEMA}, alert_count bigint"
    return records_to_dataframe(spark, results, schema)


def dq_quarantine_trips(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Run the gate on the Silver trips and return the quarantined rows for data steward review."""
    lake = Lake.scratch(spark)
    _gate_trips(lake, source_dir, run_id)
    return gate.read_quarantined_rows(lake, "silver_trips", run_id).selectExpr(
        "trip_code",
        f"{RULE_NAME} AS rule_name",
        f"{SEVERITY} AS severity",
        f"{gate.RUN_ID} AS run_id",
        "trip_id",
        *CORRECTABLE_COLUMNS,
    )


def dq_custom_amount_rules(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Quarantine trips whose total differs from their fare components or payments.

    Returns the difference for each mismatch.
    """
    silver = make_cleansing_reader(spark, source_dir)
    lake = Lake.scratch(spark)
    rules = suites.amount_rules(silver("payments"))
    report = gate.quarantine(
        lake, silver("trips"), rules, run_id, "Silver", "silver_trips"
    )
    gate.log_reports(lake, run_id, [report])
    compared_amount = col(OBSERVED).cast(MONEY)
    return gate.read_quarantined_rows(lake, "silver_trips", run_id).select(
        "trip_code",
        col(RULE_NAME).alias("rule_name"),
        "trip_id",
        "total_amount",
        compared_amount.alias("compared_amount"),
        (compared_amount - col("total_amount")).cast(MONEY).alias("difference"),
    )


def dq_required_and_length(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Count raw rows that lack a required value or exceed a declared maximum string length."""
    results = [
        {
            "source_table": report.table,
            "column_name": result.rule.column,
            "rule_kind": "required" if result.rule.category == "Null" else "max_length",
            "records_checked": result.checked,
            "records_failed": result.failed,
        }
        for report in _profile_bronze(
            spark, source_dir, suites.required_and_length_rules, run_id
        )
        for result in report.results
    ]
    schema = """source_table string, column_name string, rule_kind string,
        records_checked bigint, records_failed bigint"""
    return records_to_dataframe(spark, results, schema)


def dq_check_constraints(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Count raw rows that violate accepted-value or range constraints.

    Accepted-value checks also report the most frequent invalid value.
    """
    results = [
        {
            "source_table": report.table,
            "column_name": result.rule.column,
            "records_checked": result.checked,
            "records_failed": result.failed,
            "top_bad_value": (
                None if result.rule.category == "Range" else result.top_value
            ),
        }
        for report in _profile_bronze(
            spark, source_dir, suites.constraint_rules, run_id
        )
        for result in report.results
    ]
    schema = """source_table string, column_name string, records_checked bigint,
        records_failed bigint, top_bad_value string"""
    return records_to_dataframe(spark, results, schema)


def dq_duplicate_keys(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Quarantine rows that share a unique key within a load, and return counts per key value."""
    return quarantine_duplicates(
        Lake.scratch(spark), FolderSource(spark, source_dir), run_id
    )


def dq_foreign_keys(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Count null keys and orphans for every declared foreign key between the Silver tables."""
    return check_foreign_keys(
        Lake.scratch(spark), make_cleansing_reader(spark, source_dir), run_id
    )


def dq_scores_by_load(
    spark: SparkSession, source_dir: str, threshold: int = QUALITY_THRESHOLD
) -> DataFrame:
    """Score raw trips per load date and flag the loads that would have raised a gate alert."""
    rules = suites.trip_rules(
        make_cleansing_reader(spark, source_dir), AS_OF, unique_within=["load_date"]
    )
    scores_df = score_by_group(
        read_table(spark, source_dir, "trips"), rules, "load_date"
    )
    score = col("sum_score")
    return scores_df.withColumns(
        {"sum_score": score.cast(PERCENT), "alert": score < threshold}
    )


def dq_gated_publish(
    spark: SparkSession,
    source_dir: str,
    threshold: int = QUALITY_THRESHOLD,
    mode: gate.GateMode = gate.GateMode.HALT,
) -> DataFrame:
    """Publish daily revenue for dates that pass the quality gate, and report on all dates."""
    silver = make_cleansing_reader(spark, source_dir)
    lake = Lake.scratch(spark)
    # Skip the duplicate rule: cleansing has already deduplicated on trip code.
    rules = suites.single_trip_rules(silver, AS_OF)
    rule_columns = sorted({rule.column for rule in rules})
    trips_df = silver("trips").select(
        "trip_date", "trip_status", "total_amount", *rule_columns
    )
    return gate.publish_gated_revenue(lake, trips_df, rules, RUN_ID, threshold, mode)


def quarantine_replay(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Load and check the Silver trips, then apply data steward decisions to quarantined trips."""
    silver = make_cleansing_reader(spark, source_dir)
    lake = Lake.scratch(spark)
    trips = SilverTable(lake, TRIPS)
    trips.replace_all(silver("trips"), run_id)
    rules = suites.single_trip_rules(silver, AS_OF)
    gate.quarantine(lake, trips.table.read(), rules, run_id, "Silver", trips.table.name)
    corrections_df = read_table(spark, source_dir, "trip_corrections")
    outcomes_df = replay_quarantine(trips, corrections_df, rules, run_id)
    return outcomes_df.select(
        "trip_code", "outcome", "correction_id", *CORRECTABLE_COLUMNS, "total_amount"
    )


def volume_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check daily trip and payment load volumes for anomalies against the preceding week."""
    load_dfs = (
        read_table(spark, source_dir, name).select(
            lit(name).alias("source_table"), "load_date"
        )
        for name in ("trips", "payments")
    )
    return volume_anomalies(union_all(load_dfs))
