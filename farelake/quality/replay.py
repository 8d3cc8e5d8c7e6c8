"""Resolve quarantined trips by applying data steward decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from farelake.functions.fares import sum_fare_components
from farelake.operators.dedup import latest_per_key
from farelake.operators.merge import synchronize
from farelake.quality.checks import RULE_NAME, with_failure_count
from farelake.quality.gate import RUN_ID, read_quarantined_rows
from farelake.quality.rules import Rule
from farelake.silver.tables import SilverTable
from farelake.sources.lake import QUARANTINE

# Columns that a data steward may correct.
CORRECTABLE_COLUMNS = (
    "driver_id",
    "customer_id",
    "pickup_datetime",
    "trip_distance_miles",
    "fare_amount",
)


def apply_corrections(
    trips_df: DataFrame, corrections_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Apply the latest decision for each trip, adding ``outcome`` and ``correction_id``.

    Trips marked for replay are corrected and revalidated, becoming ``replayed`` or
    ``still_failing``. Other trips are ``written_off`` if so decided and otherwise stay ``open``.
    Only ``replayed`` trips keep the corrected values.
    """
    decisions_df = latest_per_key(
        corrections_df, ["trip_code"], ["decided_at", "correction_id"]
    ).select(
        "trip_code",
        "correction_id",
        "decision",
        struct(*CORRECTABLE_COLUMNS).alias("fix"),
    )
    updated_columns = [*CORRECTABLE_COLUMNS, "total_amount"]
    corrected_df = (
        trips_df.join(decisions_df, "trip_code", "left")
        .withColumn("original", struct(*updated_columns))
        .withColumns(
            {name: coalesce(f"fix.{name}", name) for name in CORRECTABLE_COLUMNS}
        )
        .withColumn("total_amount", sum_fare_components())
    )
    outcome_sql = """
        CASE WHEN decision = 'WriteOff' THEN 'written_off'
             WHEN decision = 'Replay' THEN IF(rules_failed = 0, 'replayed', 'still_failing')
             ELSE 'open' END"""
    return (
        with_failure_count(corrected_df, rules)
        .withColumn("outcome", expr(outcome_sql))
        .withColumns(
            {
                name: expr(f"IF(outcome = 'replayed', {name}, original.{name})")
                for name in updated_columns
            }
        )
        .select(*trips_df.columns, "outcome", "correction_id")
    )


def replay_quarantine(
    silver: SilverTable, corrections_df: DataFrame, rules: Sequence[Rule], run_id: str
) -> DataFrame:
    """Resolve the trips quarantined by ``run_id`` and return their outcomes.

    Outcomes are written to the quarantine layer, and replayed trips are merged into Silver. Trips
    are never deleted, and those updated at the source since being quarantined are left unchanged.
    """
    lake = silver.lake
    entity = silver.entity
    table_name = silver.table.name
    quarantined_df = read_quarantined_rows(lake, table_name, run_id)
    trips_df = latest_per_key(quarantined_df, entity.keys, [RULE_NAME]).select(
        *entity.source.columns, RUN_ID
    )
    resolved_df = apply_corrections(trips_df, corrections_df, rules)
    version = lake.table(QUARANTINE, f"{table_name}_outcomes").append(
        resolved_df, batch=run_id
    )
    outcomes_df = version.snapshot.only(lambda folder: folder.batch == run_id).read(
        lake.spark
    )

    join_keys = [*entity.keys, *entity.order_by]
    replayed_df = outcomes_df.filter("outcome = 'replayed'").select(
        entity.source.columns
    )
    existing_df = silver.table.read().join(replayed_df, join_keys, "left_semi")
    updates_df = entity.repair(replayed_df.join(existing_df, join_keys, "left_semi"))
    synchronize(
        silver.table,
        existing_df,
        silver.stamp(updates_df, run_id),
        entity.keys,
        updates_df.columns,
    )
    return outcomes_df
