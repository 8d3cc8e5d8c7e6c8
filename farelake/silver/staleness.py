"""Find the trips to reprocess in jobs that also depend on parent tables and the as-of date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from farelake.operators.incremental import TableChange, get_pending_change
from farelake.operators.joins import flag_keys
from farelake.silver.entities import ENTITIES, TRIPS
from farelake.sources.lake import SILVER, Lake
from farelake.sources.scratch import materialize, scratch_scope
from farelake.sources.snapshot import partition_label
from farelake.sources.table import Table

_AS_OF = "as_of"


@dataclass(frozen=True)
class StaleTrips:
    """Trips on the stale ``dates`` (all trips if ``None``) and watermarks to commit afterwards."""

    rows: DataFrame
    dates: set[str | None] | None
    marks: dict[str, Any]


def find_stale_trips(
    lake: Lake, consumer: Table, keys: Sequence[str], as_of: datetime
) -> StaleTrips:
    """Find the Silver trip date partitions that the downstream ``consumer`` table must reprocess.

    A date is stale if its trips changed, if one of their foreign ``keys`` references an added or
    removed parent id, or if ``as_of`` changed and the date lies between its old and new values.
    """
    parents = {key: ENTITIES[TRIPS.source.foreign_keys[key]] for key in keys}
    table_names = {entity.table_name for entity in (TRIPS, *parents.values())}
    changes = {
        name: get_pending_change(lake.table(SILVER, name), consumer)
        for name in table_names
    }
    watermarks = {name: change.version for name, change in changes.items()} | {
        _AS_OF: str(as_of)
    }
    trips = changes[TRIPS.table_name].after
    if any(change.before is None for change in changes.values()):
        return StaleTrips(trips.read(lake.spark), None, watermarks)

    dates = changes[TRIPS.table_name].partitions
    earlier, later = sorted([datetime.fromisoformat(consumer.mark(_AS_OF)), as_of])
    if earlier != later:
        start_date = str(earlier.date())
        end_date = str(later.date())
        dates |= {
            day for day in trips.partitions if day and start_date <= day <= end_date
        }

    with scratch_scope(lake.spark):
        changed_ids_by_key = {}
        for key, parent in parents.items():
            change = changes[parent.table_name]
            if change.partitions:
                ids = materialize(
                    _get_added_or_removed_ids(
                        lake, change, parent.source.id_column
                    ).toDF(key)
                )
                changed_ids_by_key |= {} if ids.isEmpty() else {key: ids}
        if changed_ids_by_key:
            remaining = trips.only(lambda folder: folder.partition not in dates).read(
                lake.spark
            )
            dates |= _get_referencing_dates(remaining, changed_ids_by_key)
    return StaleTrips(
        trips.only(lambda f: f.partition in dates).read(lake.spark), dates, watermarks
    )


def _get_added_or_removed_ids(
    lake: Lake, change: TableChange, id_column: str
) -> DataFrame:
    """Return the symmetric difference of the old and new ids in the changed partitions."""
    old_ids, new_ids = (
        part.read(lake.spark).select(id_column) for part in change.changed_parts()
    )
    id_counts = old_ids.distinct().union(new_ids.distinct()).groupBy(id_column).count()
    return id_counts.filter("count = 1").select(id_column)


def _get_referencing_dates(
    trips: DataFrame, ids_by_key: dict[str, DataFrame]
) -> set[str | None]:
    trip_keys = trips.select(partition_label(TRIPS.partition_by), *ids_by_key)
    for key, ids in ids_by_key.items():
        trip_keys = flag_keys(trip_keys, ids, f"_flipped_{key}")
    matched_trips = trip_keys.filter(
        " OR ".join(f"_flipped_{key}" for key in ids_by_key)
    )
    return {
        label for (label,) in matched_trips.select("_partition").distinct().collect()
    }
