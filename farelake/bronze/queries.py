"""Predefined Bronze jobs that ingest into a scratch lake and report on the stored data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from farelake.bronze import bulk, diagnostics
from farelake.bronze.change_feed import extract_changes
from farelake.bronze.ingest import get_bronze_table, ingest, ingest_from_control_table
from farelake.bronze.watermarks import WatermarkControl
from farelake.defaults import RUN_DATE, RUN_ID
from farelake.functions.numbers import money_sum
from farelake.silver.entities import TRIPS, TRIP_SUMMARY_COLUMNS
from farelake.sources.lake import Lake
from farelake.sources.readers import FolderSource, read_table, records_to_dataframe
from farelake.sources.schemas import SOURCE_TABLES


def _create_lake_with_control_table(source: FolderSource) -> Lake:
    lake = Lake.scratch(source.spark)
    WatermarkControl(lake).adopt(source.read("watermark_control"))
    return lake


def bronze_ingest_trips(
    spark: SparkSession,
    source_dir: str,
    run_id: str = RUN_ID,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest trips changed since the last watermark and return the stored rows."""
    source = FolderSource(spark, source_dir)
    lake = _create_lake_with_control_table(source)
    ingest(lake, source, run_id, run_date, tables=["trips"])
    table = get_bronze_table(lake, "trips")
    if not table.exists():
        return records_to_dataframe(spark, [], f"{TRIPS.source.ddl}, run_date date")
    return table.read(partitions=[run_date])


def bronze_load_active_tables(
    spark: SparkSession,
    source_dir: str,
    run_id: str = RUN_ID,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest every table marked active in the control table and return a per-table summary."""
    source = FolderSource(spark, source_dir)
    lake = _create_lake_with_control_table(source)
    attempts = ingest(lake, source, run_id, run_date)
    summary_df = records_to_dataframe(
        spark,
        [{"source_table": attempt.table, **vars(attempt)} for attempt in attempts],
        """source_table string, watermark_before timestamp_ntz, rows_read bigint,
        rows_written bigint""",
    )
    control_by_table = (
        WatermarkControl(lake).table.read().filter("is_active").groupBy("source_table")
    )
    status_df = control_by_table.agg(
        F.min("last_watermark_value").alias("watermark_after"),
        F.min("last_load_status").alias("load_status"),
    )
    return summary_df.join(status_df, "source_table")


def bronze_onboard_source(
    spark: SparkSession,
    source_dir: str,
    table: str = "trip_corrections",
    watermark_column: str = "decided_at",
    first_run_until: datetime = datetime(2026, 7, 1),
) -> DataFrame:
    """Ingest from the control table, register a source with one control row, and ingest again."""
    source = FolderSource(spark, source_dir, offered=[*SOURCE_TABLES, table])
    lake = _create_lake_with_control_table(source)
    first_run = ingest_from_control_table(
        lake, source, "run-1", first_run_until.date(), until=first_run_until
    )
    WatermarkControl(lake).add_source(table, watermark_column)
    second_run = ingest_from_control_table(lake, source, "run-2", RUN_DATE)
    summary_records = [
        {
            **vars(attempt),
            "run_no": run_no,
            "source_table": attempt.table,
            "watermark_column": attempt.column,
            "rows_written": attempt.rows_written or 0,
            "load_status": "Failed" if attempt.error else "Success",
        }
        for run_no, attempts in enumerate((first_run, second_run), start=1)
        for attempt in attempts
    ]
    schema = """run_no bigint, source_table string, watermark_column string,
        watermark_before timestamp_ntz, rows_written bigint, watermark_after timestamp_ntz,
        load_status string"""
    return records_to_dataframe(spark, summary_records, schema)


def source_range_extract(
    spark: SparkSession, source_dir: str, num_ranges: int = 4
) -> DataFrame:
    """Copy all trips by ``trip_id`` range and return the control totals for each range."""
    source = FolderSource(spark, source_dir)
    table = bulk.copy_table_by_key_range(
        Lake.scratch(spark), source, "trips", "trip_id", num_ranges
    )
    return (
        table.read()
        .groupBy("range_no")
        .agg(
            count("*").alias("row_count"),
            F.min("trip_id").alias("min_trip_id"),
            F.max("trip_id").alias("max_trip_id"),
            money_sum("total_amount").alias("total_amount"),
        )
    )


def backfill_daily_windows(
    spark: SparkSession,
    source_dir: str,
    start_date: date = date(2026, 4, 1),
    end_date: date = date(2026, 6, 29),
) -> DataFrame:
    """Backfill a gap in Bronze payments by day, retry the last day, and return daily totals."""
    source = FolderSource(spark, source_dir)
    lake = Lake.scratch(spark)
    outside_gap_df = source.read("payments").filter(
        ~bulk.window_date().between(start_date, end_date)
    )
    bulk.backfill_history(lake, "payments", outside_gap_df, RUN_DATE)
    bulk.backfill(lake, source, "payments", start_date, end_date)
    bulk.backfill(lake, source, "payments", end_date, end_date)

    snapshot = get_bronze_table(lake, "payments").snapshot()
    backfilled_df = snapshot.only(lambda folder: folder.batch == bulk.BACKFILL).read(
        spark
    )
    date_spine = spark.range(1).select(
        explode(sequence(lit(start_date), lit(end_date))).alias("run_date")
    )
    return (
        backfilled_df.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(col("run_date").alias("window_date"))
        .agg(
            count("modified_date").alias("row_count"),
            money_sum("amount").alias("amount"),
            F.max("modified_date").alias("max_modified_date"),
            lit(snapshot.row_count).cast("bigint").alias("bronze_rows"),
        )
    )


def bronze_reprocess_day(
    spark: SparkSession, source_dir: str, load_date: date = date(2026, 8, 12)
) -> DataFrame:
    """Reingest the trips for one load date and cleanse that load in isolation."""
    source = FolderSource(spark, source_dir)
    lake = Lake.scratch(spark)
    archive = bulk.get_archive_table(lake, "trips")
    archive.overwrite(source.read("trips"))
    load_df = bulk.reingest_load(lake, source, "trips", load_date)
    row_counts_df = load_df.groupBy("trip_code").agg(count("*").alias("rows_in_load"))
    bronze_row_count = (
        lit(archive.snapshot().row_count).cast("bigint").alias("bronze_rows")
    )
    cleansed_df = TRIPS.cleanse(load_df).join(row_counts_df, "trip_code")
    return cleansed_df.select(*TRIP_SUMMARY_COLUMNS, "rows_in_load", bronze_row_count)


def change_feed_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest each changed trip's net operation with its current source row."""
    return extract_changes(Lake.scratch(spark), FolderSource(spark, source_dir)).read()


def merge_counts_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return upsert metrics for each daily load of payments."""
    payments = read_table(spark, source_dir, "payments")
    return diagnostics.merge_counts_by_load(payments, "payment_code")


def watermark_blind_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return trips that watermark-based ingestion misses or incorrectly retains."""
    source = FolderSource(spark, source_dir)
    return diagnostics.find_watermark_gaps(
        source.read("trips"), source.read("trip_changes")
    )
