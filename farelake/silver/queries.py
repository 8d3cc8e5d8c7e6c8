"""Predefined Silver jobs. Each builds its tables in a scratch lake and reads back the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from farelake.defaults import BASELINE_DATE, RUN_ID
from farelake.operators.joins import union_all
from farelake.session import parallel_map
from farelake.silver import entities
from farelake.silver.entities import ENTITIES, TRIPS, TRIP_SUMMARY_COLUMNS, Entity
from farelake.silver.replica import TripReplica
from farelake.silver.tables import REJECT_REASON, SilverTable, load_silver
from farelake.sources.lake import SILVER, Lake
from farelake.sources.readers import (
    read_table,
    records_to_dataframe,
    split_by_load_date,
)


def _stored(
    spark: SparkSession, source_dir: str, entity: Entity, run_id: str
) -> DataFrame:
    target = SilverTable(Lake.scratch(spark), entity)
    target.replace_all(
        entity.cleanse(read_table(spark, source_dir, entity.name)), run_id
    )
    return target.table.read()


def silver_trips(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Build Silver trips: one cleansed row per trip code, partitioned by trip date."""
    derived = ["trip_date", "pickup_hour", "trip_duration_min_calc"]
    return _stored(spark, source_dir, TRIPS, run_id).select(
        *TRIPS.source.columns, *derived
    )


def silver_payments(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Build Silver payments: one cleansed row per payment code, with lineage columns."""
    payments = _stored(spark, source_dir, entities.PAYMENTS, run_id)
    return payments.drop("load_date", "processed_date", "_silver_processed_ts")


def silver_drivers(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Build Silver drivers: one row per driver code with a valid licence, partitioned by status."""
    entity = entities.DRIVERS
    return _stored(spark, source_dir, entity, run_id).select(entity.source.columns)


def silver_customers(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Build Silver customers: one cleansed row per customer code, with defaults filled in."""
    entity = entities.CUSTOMERS
    return _stored(spark, source_dir, entity, run_id).select(entity.source.columns)


def silver_locations(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Build Silver locations: one cleansed row per location that has coordinates."""
    entity = entities.LOCATIONS
    return _stored(spark, source_dir, entity, run_id).select(entity.source.columns)


def silver_rejected_rows(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Write all records that fail validation and return them with their reject reasons."""
    lake = Lake.scratch(spark)

    def build_rejected_rows(entity: Entity) -> DataFrame:
        target = SilverTable(lake, entity)
        target.keep_rejected(read_table(spark, source_dir, entity.name), run_id)
        return target.rejected.read().select(
            lit(entity.name).alias("source_table"),
            col(entity.source.code_column).alias("record_code"),
            col(entity.source.id_column).alias("record_id"),
            col(REJECT_REASON).alias("reason"),
            "modified_date",
            "load_date",
        )

    entities_with_rules = [entity for entity in ENTITIES.values() if entity.rejections]
    return union_all(parallel_map(spark, build_rejected_rows, entities_with_rules))


def bronze_to_silver_run(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Build and register all five Silver tables, and return a row count reconciliation."""
    bronze = {name: read_table(spark, source_dir, name) for name in ENTITIES}
    load_counts = load_silver(Lake.scratch(spark), bronze, run_id, full_refresh=True)
    written_counts = parallel_map(
        spark, lambda name: spark.table(name).count(), load_counts
    )
    reconciliation = [
        {
            "target_table": name,
            "rows_read": counts.processed,
            "rows_superseded": counts.superseded,
            "rows_rejected": counts.rejected,
            "rows_written": rows_written,
        }
        for (name, counts), rows_written in zip(load_counts.items(), written_counts)
    ]
    schema = """target_table string, rows_read bigint, rows_superseded bigint,
        rows_rejected bigint, rows_written bigint"""
    return records_to_dataframe(spark, reconciliation, schema)


def silver_trips_upsert(
    spark: SparkSession, source_dir: str, baseline: date = BASELINE_DATE
) -> DataFrame:
    """Upsert the loads after ``baseline``, retry the batch and return each trip's merge action."""
    lake = Lake.scratch(spark)
    initial, incremental = split_by_load_date(
        read_table(spark, source_dir, "trips"), baseline
    )
    for run_id, batch in (
        ("baseline", initial),
        ("upsert", incremental),
        ("retry", incremental),
    ):
        load_silver(lake, {"trips": batch}, run_id)
    table = lake.table(SILVER, TRIPS.table_name)
    baseline_keys = table.read(version=0).selectExpr("trip_code", "true AS was_stored")
    action = (
        when(isnull("was_stored"), "inserted")
        .when(col("_ingestion_run_id") == "baseline", "kept")
        .otherwise("updated")
    )
    merged = table.read().join(baseline_keys, "trip_code", "left")
    return merged.select(
        *TRIP_SUMMARY_COLUMNS, "load_date", action.alias("merge_action")
    )


def replace_trip_date_range(
    spark: SparkSession,
    source_dir: str,
    start_date: date = date(2026, 6, 1),
    end_date: date = date(2026, 6, 30),
    baseline: date = BASELINE_DATE,
) -> DataFrame:
    """Load trips as of ``baseline``, then overwrite an inclusive date range with current data."""
    raw = read_table(spark, source_dir, "trips")
    target = SilverTable(Lake.scratch(spark), TRIPS)
    target.replace_all(TRIPS.cleanse(split_by_load_date(raw, baseline)[0]), "baseline")
    in_range = col("trip_date").between(start_date, end_date)
    target.replace_dates(
        TRIPS.cleanse(raw).filter(in_range), start_date, end_date, RUN_ID
    )
    return target.table.read().select(*TRIP_SUMMARY_COLUMNS, in_range.alias("replaced"))


def change_feed_apply(
    spark: SparkSession, source_dir: str, baseline: date = BASELINE_DATE
) -> DataFrame:
    """Seed a trip replica from the extracts up to ``baseline`` and apply the full change feed."""
    replica = TripReplica(Lake.scratch(spark))
    replica.seed(
        split_by_load_date(read_table(spark, source_dir, "trips"), baseline)[0]
    )
    replica.apply(read_table(spark, source_dir, "trip_changes"), RUN_ID)
    return replica.read()
