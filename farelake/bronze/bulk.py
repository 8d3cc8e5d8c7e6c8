"""Ingestion outside the daily incremental run: full copies, backfills and single-load reruns."""

import logging
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, to_date, when

from farelake.bronze.ingest import (
    get_bronze_table,
    filter_changed_between,
    validate_row_count,
)
from farelake.bronze.watermarks import WATERMARK_COLUMN
from farelake.sources.lake import BRONZE, Lake
from farelake.sources.readers import Source
from farelake.sources.snapshot import PartitionFolder
from farelake.sources.table import Table

log = logging.getLogger(__name__)

# Labels for batches ingested outside the daily run.
HISTORY, BACKFILL = "history", "backfill"


def backfill_history(
    lake: Lake, name: str, df: DataFrame, run_date: date, batch: str = HISTORY
) -> int:
    """Ingest rows that predate the first incremental run. Rerunning a batch replaces its rows."""
    table = get_bronze_table(lake, name)
    staged = table.stage(
        df.withColumn("run_date", lit(run_date)), batch, keep_layout=True
    )
    validate_row_count(name, df.count(), staged.row_count)
    table.commit(staged, "APPEND", keep=lambda folder: folder.batch != batch)
    return staged.row_count


def compute_range_boundaries(low: int, high: int, num_ranges: int) -> list[int]:
    """Split [low, high] into equal ranges and return the start key of each except the first."""
    width = high - low + 1
    return [
        low + (i * width + num_ranges - 1) // num_ranges for i in range(1, num_ranges)
    ]


def copy_table_by_key_range(
    lake: Lake,
    source: Source,
    name: str,
    key: str,
    num_ranges: int,
    bounds: tuple[int, int] | None = None,
) -> Table:
    """Copy a full table by key range, partitioned by ``range_no``, and validate the row count.

    ``bounds`` defaults to the minimum and maximum key. It sets the split points but does not
    filter: out-of-bounds keys go to the first or last range.
    """
    source_count, min_key, max_key = source.key_range(name, key)
    boundaries = compute_range_boundaries(
        *(bounds or (min_key or 0, max_key or 0)), num_ranges
    )
    range_no = when(isnull(key), 0)
    for i, boundary in enumerate(boundaries):
        range_no = range_no.when(col(key) < boundary, i)
    df = source.read_ranges(name, key, boundaries)
    df = df.withColumn("range_no", range_no.otherwise(num_ranges - 1).cast("bigint"))

    table = lake.table(BRONZE, f"{name}_full_copy", partition_by="range_no")
    staged = table.stage(df, keep_layout=True)
    validate_row_count(name, source_count, staged.row_count)
    table.commit(staged, "WRITE")
    return table


def window_date() -> Column:
    """Return the date of a change's daily window. Midnight belongs to the previous day."""
    return to_date(col(WATERMARK_COLUMN) - expr("INTERVAL 1 MICROSECOND"))


def backfill(
    lake: Lake, source: Source, name: str, start_date: date, end_date: date
) -> int:
    """Backfill changes in an inclusive date range, partitioned by day, and return the row count.

    One source scan covers all days. Row counts are validated per day, and rerunning a day replaces
    only its previously backfilled rows. Rows already ingested by other batches are skipped with a
    warning, so only missing rows are written. The watermark is not updated.
    """
    start = datetime.combine(start_date, time.min)
    end = datetime.combine(end_date + timedelta(days=1), time.min)
    table, df = get_bronze_table(lake, name), filter_changed_between(
        source.read(name), start, end
    )

    def should_keep(folder: PartitionFolder) -> bool:
        return (
            folder.batch != BACKFILL
            or not start_date <= date.fromisoformat(folder.partition) <= end_date
        )

    if table.exists():
        existing_df = filter_changed_between(
            table.snapshot().only(should_keep).read(lake.spark), start, end
        )
        if overlap_count := existing_df.count():
            log.warning(
                "Bronze already holds %d rows of %s in these days", overlap_count, name
            )
            df = df.exceptAll(existing_df.select(df.columns))
    df = df.withColumn("run_date", window_date())
    source_counts = {
        str(day): count for day, count in df.groupBy("run_date").count().collect()
    }

    staged = table.stage(df, BACKFILL)
    staged_counts = {folder.partition: folder.rows for folder in staged.folders}
    for day in sorted(source_counts.keys() | staged_counts.keys()):
        validate_row_count(
            f"{name} on {day}", source_counts.get(day, 0), staged_counts.get(day, 0)
        )
    table.commit(staged, "BACKFILL", keep=should_keep)
    return staged.row_count


def get_archive_table(lake: Lake, name: str) -> Table:
    """Return a source table's archive, partitioned by load date so each load can be reprocessed."""
    return lake.table(BRONZE, f"{name}_by_load", partition_by="load_date")


def reingest_load(lake: Lake, source: Source, name: str, load_date: date) -> DataFrame:
    """Overwrite one archive partition from the source and return only that partition's rows."""
    archive = get_archive_table(lake, name)
    load_df = source.read(name).filter(col("load_date") == load_date)
    archive.replace_partitions(load_df, [load_date])
    return archive.read(partitions=[load_date])
