"""Uniqueness and referential integrity checks for the keys declared on all source tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from farelake.operators.joins import union_all
from farelake.operators.sizing import materialize_for_reuse
from farelake.quality.checks import OBSERVED, RULE_NAME, QualityReport, profile
from farelake.quality.gate import log_reports, quarantine, read_quarantined_rows
from farelake.quality.rules import null_check
from farelake.quality.suites import foreign_key_rules, uniqueness_rules
from farelake.session import parallel_map
from farelake.silver.tables import SilverReader
from farelake.sources.lake import Lake
from farelake.sources.readers import Source, records_to_dataframe
from farelake.sources.schemas import SOURCE_TABLES, SourceTable

ORPHAN_SCHEMA = """
    child_table string, column_name string, parent_table string, records_checked bigint,
    null_keys bigint, records_failed bigint, missing_parents bigint"""


def quarantine_duplicates(lake: Lake, bronze: Source, run_id: str) -> DataFrame:
    """Quarantine all rows that share a unique key within a load, and return counts per key value.

    ``distinct_rows`` is 1 when the duplicates are redeliveries of the same row.
    """

    def quarantine_table_duplicates(table: SourceTable) -> DataFrame:
        rules = uniqueness_rules(table)
        quarantine(lake, bronze.read(table.name), rules, run_id, "Bronze", table.name)
        quarantined_df = read_quarantined_rows(lake, table.name, run_id)
        return quarantined_df.filter(
            col(RULE_NAME).isin([rule.name for rule in rules])
        ).selectExpr(
            f"'{table.name}' AS source_table",
            f"replace({RULE_NAME}, 'DuplicateCheck_') AS column_name",
            "load_date",
            f"{OBSERVED} AS key_value",
            f"{table.id_column} AS id",
            "modified_date",
        )

    # Within a load, rows with the same id and modified_date are exact duplicates.
    return (
        union_all(
            parallel_map(
                lake.spark, quarantine_table_duplicates, SOURCE_TABLES.values()
            )
        )
        .groupBy("source_table", "column_name", "load_date", "key_value")
        .agg(
            count("*").alias("records_failed"),
            count_distinct("id", "modified_date").alias("distinct_rows"),
            count_distinct("id").alias("distinct_ids"),
        )
    )


def check_foreign_keys(lake: Lake, silver: SilverReader, run_id: str) -> DataFrame:
    """Count the null keys, orphans and missing parents of every foreign key, and log each rule."""

    def materialize_keys(table: SourceTable) -> DataFrame:
        return materialize_for_reuse(
            silver(table.name).select(table.id_column, *table.foreign_keys)
        )

    tables = SOURCE_TABLES.values()
    key_dfs = dict(
        zip(SOURCE_TABLES, parallel_map(lake.spark, materialize_keys, tables))
    )

    def profile_foreign_keys(child: SourceTable) -> QualityReport:
        rules = [
            *foreign_key_rules(child, key_dfs.__getitem__),
            *map(null_check, child.foreign_keys),
        ]
        return profile(key_dfs[child.name], rules, "Silver", f"silver_{child.name}")

    child_tables = [table for table in tables if table.foreign_keys]
    audit_reports, summary = [], []
    for child, report in zip(
        child_tables, parallel_map(lake.spark, profile_foreign_keys, child_tables)
    ):
        orphan_results = [
            result for result in report.results if result.rule.category == "Referential"
        ]
        null_counts = {
            r.rule.column: r.failed for r in report.results if r.rule.category == "Null"
        }
        audit_reports.append(replace(report, results=orphan_results))
        summary += [
            {
                "child_table": report.table,
                "column_name": result.rule.column,
                "parent_table": f"silver_{child.foreign_keys[result.rule.column]}",
                "records_checked": result.checked,
                "null_keys": null_counts[result.rule.column],
                "records_failed": result.failed,
                "missing_parents": result.distinct_values,
            }
            for result in orphan_results
        ]
    log_reports(lake, run_id, audit_reports)
    return records_to_dataframe(lake.spark, summary, ORPHAN_SCHEMA)
