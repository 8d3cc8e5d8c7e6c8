"""Incremental ingestion: load changed rows, validate the row count, then advance the watermark."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from farelake.bronze.watermarks import WATERMARK_COLUMN, WatermarkControl
from farelake.functions.times import timestamp, utc_now
from farelake.monitoring.audit import (
    FAILED,
    SUCCEEDED,
    audit_id,
    audit_log,
    format_error,
)
from farelake.session import parallel_map, run_concurrently
from farelake.sources.lake import BRONZE, Lake
from farelake.sources.readers import Source, records_to_dataframe
from farelake.sources.schemas import SOURCE_TABLES
from farelake.sources.table import Table

log = logging.getLogger(__name__)


class RowCountMismatch(RuntimeError):
    """Raised when the written row count does not match the source row count."""


def validate_row_count(label: str, source_count: int, staged_count: int) -> None:
    """Fail a load before it commits if the counts show missing or duplicated rows."""
    if source_count != staged_count:
        raise RowCountMismatch(
            f"BRONZE_ROWCOUNT_MISMATCH: {label} has {source_count} rows in the source, {staged_count} landed"
        )


@dataclass
class IngestionAttempt:
    """State of one attempt to ingest a table, populated as the attempt progresses."""

    table: str
    watermark_before: datetime
    watermark_after: datetime
    column: str = WATERMARK_COLUMN
    started: datetime = field(default_factory=utc_now)
    ended: datetime | None = None
    rows_read: int | None = None
    rows_written: int | None = None
    nulls_in_required: dict[str, int] = field(default_factory=dict)
    error: Exception | None = None


def get_bronze_table(lake: Lake, name: str) -> Table:
    """Return the Bronze table for a source table, partitioned by run date."""
    return lake.table(BRONZE, name, partition_by="run_date")


def read_bronze(lake: Lake, name: str) -> DataFrame:
    """Read all Bronze rows of a declared source table, selecting only its source columns."""
    table = get_bronze_table(lake, name)
    table_spec = SOURCE_TABLES[name]
    if not table.exists():
        return records_to_dataframe(lake.spark, [], table_spec.ddl)
    return table.read().select(table_spec.columns)


def filter_changed_between(
    df: DataFrame,
    after: datetime | None,
    until: datetime | None,
    column: str = WATERMARK_COLUMN,
) -> DataFrame:
    """Filter to rows last modified in ``(after, until]``. ``None`` leaves that side unbounded."""
    if after is not None:
        df = df.filter(col(column) > timestamp(after))
    if until is not None:
        df = df.filter(col(column) <= timestamp(until))
    return df


def ingest(
    lake: Lake,
    source: Source,
    run_id: str,
    run_date: date,
    tables: Collection[str] | None = None,
    until: datetime | None = None,
    trigger: str = "Manual",
) -> list[IngestionAttempt]:
    """Ingest new rows from all active tables in parallel, optionally limited to ``tables``.

    Every table is audited. A failed table keeps its watermark and does not block the others; its
    error is raised after they finish. Watermarks advance to the latest ingested change rather than
    the current time, so rows written during the extract are picked up by the next run.
    """
    attempts = [
        IngestionAttempt(name, watermark, watermark)
        for name, watermark in WatermarkControl(lake).active().items()
        if tables is None or name in tables
    ]
    _ingest_tables(lake, source, attempts, run_id, run_date, until, trigger)
    for attempt in attempts:
        if attempt.error:
            raise attempt.error
    return attempts


def ingest_from_control_table(
    lake: Lake,
    source: Source,
    run_id: str,
    run_date: date,
    skipped: Collection[str] = (),
    until: datetime | None = None,
    trigger: str = "Manual",
) -> list[IngestionAttempt]:
    """Like ``ingest``, but the control table alone defines the tables and their watermark columns.

    New sources need no code changes because their schema is discovered. A table that is missing or
    lacks its timestamp column is audited and returned with ``error`` set instead of raising.
    """
    control_rows = {
        n: row
        for n, row in WatermarkControl(lake).governing().items()
        if n not in skipped
    }
    attempts = [
        IngestionAttempt(name, row.value, row.value, row.column)
        for name, row in control_rows.items()
    ]
    if attempts:
        row_ids = [row.row_id for row in control_rows.values()]
        _ingest_tables(
            lake, source, attempts, run_id, run_date, until, trigger, row_ids
        )
    return attempts


def _ingest_tables(
    lake: Lake,
    source: Source,
    attempts: list[IngestionAttempt],
    run_id: str,
    run_date: date,
    until: datetime | None,
    trigger: str,
    row_ids: Collection[int] = (),
) -> None:
    def run_attempt(attempt: IngestionAttempt) -> None:
        try:
            _land(lake, source, attempt, run_date, until)
        except Exception as error:
            attempt.error = error
        attempt.ended = utc_now()

    parallel_map(lake.spark, run_attempt, attempts)
    new_watermarks = {
        attempt.table: attempt.watermark_after
        for attempt in attempts
        if not attempt.error
    }
    failed_tables = [attempt.table for attempt in attempts if attempt.error]
    run_entries = [
        _build_run_audit_entry(attempt, run_id, trigger) for attempt in attempts
    ]
    null_entries = [
        entry
        for attempt in attempts
        for entry in _build_null_audit_entries(attempt, run_id)
    ]
    run_concurrently(
        lake.spark,
        lambda: WatermarkControl(lake).advance(
            run_id, new_watermarks, failed_tables, row_ids
        ),
        lambda: audit_log(lake, "run_audit").record(run_entries),
        lambda: audit_log(lake, "quality_audit").record(null_entries),
    )


def _land(
    lake: Lake,
    source: Source,
    attempt: IngestionAttempt,
    run_date: date,
    until: datetime | None,
) -> None:
    table_spec = SOURCE_TABLES.get(attempt.table)
    column = attempt.column
    source_df = (
        source.read(attempt.table) if table_spec else source.discover(attempt.table)
    )
    if not dict(source_df.dtypes).get(column, "").startswith("timestamp"):
        raise LookupError(f"{attempt.table} has no time column {column!r}")
    changed_df = filter_changed_between(
        source_df, attempt.watermark_before, until, column
    )
    max_timestamp = F.max(column).cast("timestamp_ntz")
    attempt.rows_read, new_watermark = changed_df.agg(
        F.count("*"), max_timestamp
    ).first()
    new_watermark = new_watermark or attempt.watermark_before

    # Cap the copy at the latest timestamp counted, since the source may keep changing. The batch is
    # labelled with its starting watermark, so a retry from there replaces it instead of appending.
    bounded_df = filter_changed_between(
        source_df, attempt.watermark_before, new_watermark, column
    )
    batch = f"after {attempt.watermark_before.isoformat()}"
    required_cols = table_spec.required_columns if table_spec else [column]
    null_counts = Observation()
    observed_df = bounded_df.observe(
        null_counts, *(count_if(isnull(name)).alias(name) for name in required_cols)
    )

    table = get_bronze_table(lake, attempt.table)
    staged = table.stage(
        observed_df.withColumn("run_date", lit(run_date)), batch, keep_layout=True
    )
    validate_row_count(attempt.table, attempt.rows_read, staged.row_count)
    attempt.nulls_in_required = {
        name: count for name, count in null_counts.get.items() if count
    }
    if attempt.nulls_in_required:
        log.warning(
            "Required columns of %s hold nulls: %s",
            table.name,
            attempt.nulls_in_required,
        )
    if staged.row_count:
        table.commit(staged, "APPEND", keep=lambda folder: folder.batch != batch)
    attempt.rows_written, attempt.watermark_after = staged.row_count, new_watermark


def _build_run_audit_entry(
    attempt: IngestionAttempt, run_id: str, trigger: str
) -> dict[str, Any]:
    return {
        "audit_id": audit_id("table_ingest", run_id, attempt.table, attempt.started),
        "flow_name": "table_ingest",
        "run_id": run_id,
        "trigger_type": trigger,
        "source_table": attempt.table,
        "start_time": attempt.started,
        "end_time": attempt.ended,
        "run_status": FAILED if attempt.error else SUCCEEDED,
        "records_read": attempt.rows_read,
        "records_written": attempt.rows_written,
        "records_rejected": 0,
        "error_message": format_error(attempt.error) if attempt.error else None,
        "created_date": attempt.ended,
    }


def _build_null_audit_entries(
    attempt: IngestionAttempt, run_id: str
) -> list[dict[str, Any]]:
    """Build a warning entry for each required column with nulls. The rows remain in Bronze."""
    return [
        {
            "audit_id": audit_id(
                "landing", run_id, attempt.table, column, attempt.started
            ),
            "run_id": run_id,
            "layer_name": "Bronze",
            "checked_table": attempt.table,
            "rule_name": f"NullCheck_{column}",
            "rule_category": "Null",
            "records_checked": attempt.rows_read,
            "records_failed": null_count,
            "severity": "Warning",
            "execution_datetime": attempt.ended,
        }
        for column, null_count in attempt.nulls_in_required.items()
    ]
