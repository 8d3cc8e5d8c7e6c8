"""Propagate source hard deletes to Silver, since watermark-based extracts cannot detect them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelake.functions.numbers import id_range
from farelake.monitoring.audit import run_job
from farelake.operators.joins import flag_keys
from farelake.operators.merge import RowCounts, upsert
from farelake.silver.entities import TRIPS
from farelake.silver.tables import DELETED_AT_SOURCE, REJECT_REASON, SilverTable
from farelake.sources.lake import Lake
from farelake.sources.scratch import materialize, scratch_scope


def apply_deletes(lake: Lake, changes: DataFrame, run_id: str) -> RowCounts:
    """Apply the deletes in a batch of the trip change feed and audit the run.

    Batches are idempotent and can be applied in any order. A trip id counts as deleted while its
    highest change version is a delete. Its Silver row, and any later loads of that id, go to the
    rejected table. The row is restored once a higher version reinstates the id. The feed is never
    used to update column values or insert new trips.
    """
    silver = SilverTable(lake, TRIPS)
    delete_flags = changes.select(
        "trip_id",
        "change_version",
        (col("change_operation") == "D").alias("is_deleted"),
        id_range("trip_id").alias("id_range"),
    )

    def filter_by_batch_ids(df: DataFrame, is_deleted: bool) -> DataFrame:
        ids = (
            delete_flags.filter(col("is_deleted") == is_deleted)
            .select("trip_id")
            .distinct()
        )
        return (
            flag_keys(df, ids, "_named").filter("_named").select(TRIPS.source.columns)
        )

    def apply_batch() -> RowCounts:
        upsert(silver.last_changes, delete_flags, ["trip_id"], ["change_version"])
        affected = filter_by_batch_ids(silver.table.read(), is_deleted=True)
        if silver.rejected.exists():
            deleted = silver.rejected.read().filter(
                col(REJECT_REASON) == DELETED_AT_SOURCE
            )
            affected = affected.unionByName(
                filter_by_batch_ids(deleted, is_deleted=False)
            )
        # Upsert these rows again to re-evaluate each against its id's updated deletion state.
        return silver.upsert(materialize(affected), run_id)

    with scratch_scope(lake.spark):
        steps = {TRIPS.table_name: apply_batch}
        return run_job(lake, run_id, "apply_deletes", ("Bronze", "Silver"), steps)[
            TRIPS.table_name
        ]
