"""An uncleansed replica of the source trips table, kept in sync by change data capture (CDC)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farelake.functions.numbers import id_range
from farelake.monitoring.audit import run_job
from farelake.operators.merge import RowCounts, upsert
from farelake.silver.entities import TRIPS
from farelake.sources.lake import CONTROL, SILVER, Lake

# The trip columns included in the change feed.
REPLICATED_COLUMNS = (
    "trip_id",
    "trip_code",
    "driver_id",
    "customer_id",
    "pickup_datetime",
    "total_amount",
    "trip_status",
)


class TripReplica:
    """A replica table with one row per trip id and its last applied ``change_version``."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.table = lake.table(
            SILVER, "trips_replica", "id_range", required=["trip_id"]
        )
        self.deletions = lake.table(CONTROL, "trips_replica_deletions")

    def seed(self, raw_trips: DataFrame) -> None:
        """Initialise from extracts. Rows get a null version so that any change supersedes them."""
        latest_trips = TRIPS.latest_per_id(raw_trips).select(*REPLICATED_COLUMNS)
        unversioned = latest_trips.withColumn(
            "change_version", lit(None).cast("bigint")
        )
        self.table.overwrite(_stored_form(unversioned))

    def apply(self, changes: DataFrame, run_id: str) -> RowCounts:
        """Merge inserts, updates and deletes idempotently, in any order, and audit the run."""
        merge = partial(
            upsert,
            self.table,
            changes.select(*REPLICATED_COLUMNS, "change_version", "change_operation"),
            keys=["trip_id"],
            order_by=["change_version"],
            delete_when=col("change_operation") == "D",
            tombstones=self.deletions,
            to_table_rows=_stored_form,
        )
        name = self.table.name
        counts = run_job(
            self.lake, run_id, "apply_changes", ("Bronze", "Silver"), {name: merge}
        )
        return counts[name]

    def read(self) -> DataFrame:
        """Return the current rows of the replica."""
        return self.table.read().select(*REPLICATED_COLUMNS, "change_version")


def _stored_form(rows: DataFrame) -> DataFrame:
    return rows.drop("change_operation").withColumn("id_range", id_range("trip_id"))
