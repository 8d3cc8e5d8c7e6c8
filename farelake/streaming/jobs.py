"""Streaming jobs that can stop and resume at any point and accept arbitrarily late data.

State is kept in lake tables instead of a state store, so it needs no watermark and can be queried.
Every write is idempotent, so Spark can safely replay an unfinished micro-batch.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hour,
    isnotnull,
    struct,
    to_date,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from farelake import defaults
from farelake.bronze.ingest import get_bronze_table
from farelake.functions.numbers import PERCENT, quality_score
from farelake.functions.times import hour_start, utc_now
from farelake.gold.maintained import refresh_marts
from farelake.monitoring.audit import audit_log
from farelake.operators.incremental import MaintainedAggregate
from farelake.operators.layout import is_grouped_by
from farelake.plans.daily import catch_up_silver
from farelake.quality.checks import RULE_NAME
from farelake.quality.gate import run_gate
from farelake.quality.rules import Rule
from farelake.quality.suites import single_trip_rules
from farelake.session import parallel_map
from farelake.silver.entities import ENTITIES, Entity
from farelake.silver.replica import TripReplica
from farelake.silver.tables import SilverTable, stored
from farelake.sources.lake import BRONZE, QUARANTINE, Lake
from farelake.sources.readers import records_to_dataframe
from farelake.streaming.sources import for_each_batch

HOURLY_SLICES = MaintainedAggregate(
    "gold_hourly_slices",
    keys=("slice_start", "slice_end"),
    measures={
        "row_count": "sum(deliveries)",
        "version_count": "count(DISTINCT trip_id, modified_date)",
        "max_modified_date": "max(modified_date)",
    },
)


def ingest_bronze(
    stream: DataFrame, lake: Lake, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append incoming rows to Bronze unchanged, ingesting each file exactly once.

    Rows are partitioned by load date and written to the same table as the daily run.
    """
    stream_name = f"bronze_{table}"
    return for_each_batch(
        stream, lake, stream_name, partial(_land, lake, table, stream_name), interval
    )


def bronze_to_gold(
    trips: DataFrame,
    payments: DataFrame,
    lake: Lake,
    as_of: datetime | None = None,
    threshold: int = defaults.QUALITY_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream trips and payments through Bronze, the quality gate and Silver into the four marts.

    Both streams run as one query, so the marts have a single writer. The other three Silver tables
    must already exist. Trips that fail validation are quarantined but still passed downstream. A
    pickup after ``as_of`` (by default, the micro-batch's processing time) fails validation.
    """
    stream_name = "bronze_to_gold"
    streams = {"trips": trips, "payments": payments}
    nested_trips_df, nested_payments_df = (
        df.select(struct("*").alias(table)) for table, df in streams.items()
    )

    def process_batch(batch: DataFrame, run_id: str) -> None:
        dfs = {
            table: batch.filter(isnotnull(table)).select(f"{table}.*")
            for table in streams
        }
        parallel_map(
            lake.spark,
            lambda table: _land(lake, table, stream_name, dfs[table], run_id),
            dfs,
        )
        rules = single_trip_rules(stored(lake), as_of or utc_now())
        run_gate(lake, dfs["trips"], rules, run_id, "Bronze", "trips", threshold)
        catch_up_silver(lake, run_id, {table: ENTITIES[table] for table in streams})
        refresh_marts(lake, run_id)

    combined_df = nested_trips_df.unionByName(
        nested_payments_df, allowMissingColumns=True
    )
    return for_each_batch(combined_df, lake, stream_name, process_batch, interval)


def _land(
    lake: Lake, table: str, stream_name: str, batch: DataFrame, run_id: str
) -> None:
    dated_df = batch.withColumn("run_date", col("load_date"))
    bronze = get_bronze_table(lake, table)
    if bronze.mark(stream_name) != run_id:
        staged = bronze.stage(dated_df, keep_layout=is_grouped_by(dated_df, "run_date"))
        bronze.commit(
            staged, "APPEND", keep=lambda folder: True, marks={stream_name: run_id}
        )


def upsert_silver(
    stream: DataFrame,
    lake: Lake,
    entity: Entity,
    marts: Sequence[MaintainedAggregate] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Cleanse and upsert each micro-batch into Silver, then refresh the given marts."""
    silver = SilverTable(lake, entity)

    def process_batch(batch: DataFrame, run_id: str) -> None:
        silver.upsert(batch, run_id)
        for mart in marts:
            mart.refresh(lake, silver.table)

    return for_each_batch(stream, lake, entity.table_name, process_batch, interval)


def apply_changes(
    stream: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Apply a change data capture (CDC) stream to the trips replica."""
    replica = TripReplica(lake)
    return for_each_batch(stream, lake, replica.table.name, replica.apply, interval)


def summarize_hourly(
    stream: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURLY_SLICES``: row and distinct version counts per hour of ``modified_date``.

    A narrow log of received trip versions allows a slice to be recomputed when late data arrives.
    The log is partitioned by day, and only the days affected by a micro-batch are recomputed.
    """
    delivery_log = lake.table(BRONZE, "trip_deliveries", partition_by="modified_day")
    slice_start = hour_start(to_date("modified_date"), hour("modified_date"))
    slice_columns = {
        "slice_start": slice_start,
        "slice_end": slice_start + expr("INTERVAL 1 HOUR"),
        "modified_day": to_date("modified_date"),
    }

    def process_batch(batch: DataFrame, run_id: str) -> None:
        versions_df = batch.groupBy("trip_id", "modified_date").agg(
            count("*").alias("deliveries")
        )
        delivery_log.append_once(
            versions_df.withColumns(slice_columns), HOURLY_SLICES.name, run_id
        )
        HOURLY_SLICES.refresh(lake, delivery_log)

    return for_each_batch(stream, lake, HOURLY_SLICES.name, process_batch, interval)


def check_quality(
    stream: DataFrame,
    lake: Lake,
    table: str,
    rules: Sequence[Rule],
    threshold: int = defaults.QUALITY_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply the quality gate to each raw micro-batch as a separate run."""

    def process_batch(batch: DataFrame, run_id: str) -> None:
        run_gate(lake, batch, rules, run_id, "Bronze", table, threshold)

    return for_each_batch(stream, lake, f"quality_{table}", process_batch, interval)


def quality_totals(lake: Lake, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule's checked, failed and quarantined counts and score across all batches."""
    rule_records = [{"rule_name": rule.name} for rule in rules]
    entries_df = records_to_dataframe(
        lake.spark, rule_records, "rule_name string, quarantined int"
    )
    audit_df = (
        audit_log(lake, "quality_audit").read().filter(col("checked_table") == table)
    )
    entries_df = entries_df.unionByName(audit_df, allowMissingColumns=True)
    if (quarantine := lake.table(QUARANTINE, table)).exists():
        quarantined_df = quarantine.read().selectExpr(
            f"{RULE_NAME} AS rule_name", "1 AS quarantined"
        )
        entries_df = entries_df.unionByName(quarantined_df, allowMissingColumns=True)
    count_columns = ("records_checked", "records_failed", "quarantined")
    return (
        entries_df.groupBy("rule_name")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .withColumn(
            "rule_score",
            quality_score("records_checked", "records_failed").cast(PERCENT),
        )
    )
