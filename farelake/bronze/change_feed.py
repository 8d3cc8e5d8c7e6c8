"""Change tracking extraction, which captures the deletes that watermark-based extraction misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from farelake.silver.entities import TRIPS
from farelake.sources.lake import BRONZE, Lake
from farelake.sources.readers import Source
from farelake.sources.table import Table

# Source columns included in each change record.
CURRENT_COLUMNS = (
    "trip_code",
    "driver_id",
    "customer_id",
    "trip_status",
    "total_amount",
    "modified_date",
)


def compute_net_changes(changes: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Return each changed trip's latest operation and change count with its current source row.

    Trips that were deleted or are missing from the source are kept, with null source columns.
    """
    latest_changes = (
        changes.select("trip_id", "change_version", "change_operation")
        .distinct()
        .groupBy("trip_id")
        .agg(
            F.max("change_version").alias("change_version"),
            max_by("change_operation", "change_version").alias("change_operation"),
            count("*").alias("change_count"),
        )
    )
    current_trips = TRIPS.latest_per_id(raw_trips).select("trip_id", *CURRENT_COLUMNS)
    not_deleted = col("change_operation") != "D"
    return latest_changes.join(current_trips, "trip_id", "left").withColumns(
        {name: when(not_deleted, col(name)) for name in CURRENT_COLUMNS}
    )


def extract_changes(lake: Lake, source: Source) -> Table:
    """Ingest the net changes since the last extract.

    The maximum version is checkpointed as the ``change_version`` mark in the same commit as the
    rows, so the next extract resumes exactly where this one ended.
    """
    table = lake.table(BRONZE, "trip_net_changes")
    changes = source.read("trip_changes")
    if (last_version := table.mark("change_version")) is not None:
        changes = changes.filter(col("change_version") > last_version)
    staged = table.stage(compute_net_changes(changes, source.read("trips")))
    max_version = staged.read(lake.spark).agg(F.max("change_version")).first()[0]
    marks = {} if max_version is None else {"change_version": max_version}
    table.commit(staged, "APPEND", keep=lambda folder: True, marks=marks)
    return table
