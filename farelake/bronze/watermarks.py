"""Control table that tracks which source tables to ingest and the watermark of each."""

from collections.abc import Collection, Mapping
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, min_by, struct, when, zeroifnull

from farelake.functions.times import timestamp, utc_now
from farelake.sources.lake import CONTROL, Lake
from farelake.sources.readers import records_to_dataframe
from farelake.sources.schemas import SCHEMAS, SOURCE_SYSTEM, SOURCE_TABLES

WATERMARK_COLUMN = "modified_date"

# Watermark for a table that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1)

_EFFECTIVE_ROWS_KEY = "governing_rows"


class Watermark(NamedTuple):
    """A table's watermark column and value, from the control row identified by ``row_id``."""

    row_id: int
    column: str
    value: datetime


class WatermarkControl:
    """Reads and updates the lake's ``watermark_control`` table."""

    def __init__(self, lake: Lake):
        self.table = lake.table(CONTROL, "watermark_control")

    def adopt(self, control_df: DataFrame) -> None:
        """Overwrite the control table with the given rows."""
        self.table.overwrite(control_df)

    def start(
        self,
        tables: Collection[str] = tuple(SOURCE_TABLES),
        at: datetime = INITIAL_WATERMARK,
    ) -> None:
        """Create one active control row per table."""
        rows = [
            _build_control_row(name, Watermark(row_id, WATERMARK_COLUMN, at))
            for row_id, name in enumerate(tables, start=1)
        ]
        self.adopt(
            records_to_dataframe(self.table.spark, rows, SCHEMAS["watermark_control"])
        )

    def add_source(
        self, table: str, column: str, at: datetime = INITIAL_WATERMARK
    ) -> None:
        """Register a table with its own watermark column, replacing its existing control rows."""
        existing_df = self.table.read()
        (max_id,) = existing_df.agg(zeroifnull(F.max("watermark_id"))).first()
        row = _build_control_row(table, Watermark(max_id + 1, column, at))
        new_row_df = records_to_dataframe(
            self.table.spark, [row], SCHEMAS["watermark_control"]
        )
        self.adopt(
            existing_df.filter(col("source_table") != table).unionByName(new_row_df)
        )

    def governing(self) -> dict[str, Watermark]:
        """Return the effective control row for each active table, including undeclared tables.

        If several rows are active, prefer the previously effective one, then the earliest watermark.
        """
        not_yet_effective = ~col("watermark_id").isin(
            *self.table.mark(_EFFECTIVE_ROWS_KEY) or ()
        )
        precedence = struct(not_yet_effective, "last_watermark_value", "watermark_id")
        row_struct = struct("watermark_id", "watermark_column", "last_watermark_value")
        control_by_table = self.table.read().filter("is_active").groupBy("source_table")
        effective_rows = control_by_table.agg(min_by(row_struct, precedence)).collect()
        return {table: Watermark(*values) for table, values in sorted(effective_rows)}

    def active(self) -> dict[str, datetime]:
        """Return the earliest active watermark for each declared table with an active row."""
        is_declared = col("source_table").isin(*SOURCE_TABLES)
        active_df = self.table.read().filter(col("is_active") & is_declared)
        watermarks = dict(
            active_df.groupBy("source_table")
            .agg(F.min("last_watermark_value"))
            .collect()
        )
        return {name: watermarks[name] for name in SOURCE_TABLES if name in watermarks}

    def advance(
        self,
        run_id: str,
        new_watermarks: Mapping[str, datetime],
        failed_tables: Collection[str],
        row_ids: Collection[int] = (),
    ) -> None:
        """Record a run's results in its tables' active control rows. Watermarks never decrease.

        If ``row_ids`` is given, only those rows are updated, and they become the effective rows
        for their tables.
        """
        table_name = col("source_table")
        watermark = col("last_watermark_value")
        new_values = [
            when(table_name == table, timestamp(value))
            for table, value in new_watermarks.items()
        ]
        updates = {
            "last_watermark_value": (
                greatest(watermark, *new_values) if new_watermarks else watermark
            ),
            "last_run_id": lit(run_id),
            "last_load_status": when(
                table_name.isin(*failed_tables), "Failed"
            ).otherwise("Success"),
            "last_updated_date": timestamp(utc_now()),
        }
        should_update = col("is_active") & table_name.isin(
            *new_watermarks, *failed_tables
        )
        if row_ids:
            should_update &= col("watermark_id").isin(*row_ids)
        marks = {
            _EFFECTIVE_ROWS_KEY: sorted(
                {*(self.table.mark(_EFFECTIVE_ROWS_KEY) or ()), *row_ids}
            )
        }
        columns = {
            name: when(should_update, expr).otherwise(col(name))
            for name, expr in updates.items()
        }
        self.table.overwrite(self.table.read().withColumns(columns), marks=marks)


def _build_control_row(table: str, watermark: Watermark) -> dict[str, Any]:
    return {
        "watermark_id": watermark.row_id,
        "source_system": SOURCE_SYSTEM,
        "source_schema": "ops",
        "source_table": table,
        "watermark_column": watermark.column,
        "last_watermark_value": watermark.value,
        "last_load_status": "Success",
        "last_updated_date": utc_now(),
        "is_active": True,
    }
