"""Incrementally refresh the marts and the fact table from changes in Silver.

The marts are rolled up from stored aggregates per driver, customer, hour and location. A refresh
subtracts the old totals of the changed trip date partitions and adds the new ones, without reading
other trips. If that would scan more rows than Silver contains, it falls back to a full recompute.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    size,
)

from farelake.bronze.ingest import read_bronze
from farelake.functions.numbers import id_range, money_sum, ratio
from farelake.gold import marts, star
from farelake.gold.build import (
    FACT_TABLE,
    build_gold,
    get_gold_table,
    add_audit_columns,
    get_star_schema_builders,
)
from farelake.monitoring.audit import run_job
from farelake.operators.incremental import TableChange, get_pending_change
from farelake.operators.joins import union_all
from farelake.operators.merge import RowCounts
from farelake.silver.entities import PAYMENTS, TRIPS, Entity, completed
from farelake.silver.staleness import find_stale_trips
from farelake.silver.tables import stored
from farelake.sources.lake import CONTROL, GOLD, SILVER, Lake


def refresh_marts(lake: Lake, run_id: str) -> dict[str, RowCounts]:
    """Refresh and audit the four marts. The result matches a full rebuild from Silver."""
    totals = _IncrementalTotals(lake)
    builders = {
        "gold_driver_performance": lambda read: marts.build_driver_mart(
            totals.per_driver(), read("drivers")
        ),
        "gold_customer_behavior": lambda read: marts.build_customer_mart(
            totals.per_customer(), totals.payment_usage(), read("customers")
        ),
        "gold_peak_hours": lambda read: marts.build_hour_mart(
            totals.per_hour(), read("drivers")
        ),
        "gold_peak_zones": lambda read: marts.zone_mart(
            totals.per_location(), read("locations")
        ),
    }
    return build_gold(lake, stored(lake), run_id, builders)


def refresh_facts(lake: Lake, run_id: str, as_of: date) -> dict[str, RowCounts]:
    """Overwrite stale fact table partitions. New rows get surrogate keys above all earlier ones."""

    def refresh() -> RowCounts:
        table = get_gold_table(lake, FACT_TABLE)
        read_silver = stored(lake)
        end_of_day = datetime.combine(as_of + timedelta(days=1), time.min)
        stale = find_stale_trips(
            lake, table, list(TRIPS.source.foreign_keys), end_of_day
        )
        first_key = table.mark("next_key") or 0
        rows_written = 0
        if stale.dates != set():
            facts = star.fact_trips(
                stale.rows, *map(read_silver, star.DIMENSIONS), as_of, first_key
            )
            staged = table.stage(add_audit_columns(facts, run_id), evolve=True)
            (last_key,) = staged.read(lake.spark).agg(F.max("trip_key")).first()
            table.commit(
                staged,
                "REPLACE",
                keep=lambda folder: stale.dates and folder.partition not in stale.dates,
                marks={**stale.marks, "next_key": (last_key or first_key) + 1},
            )
            rows_written = staged.row_count
        lake.register(GOLD, table)
        return RowCounts(processed=rows_written, inserted=rows_written)

    return run_job(
        lake, run_id, "build_marts", ("Silver", "Gold"), {FACT_TABLE: refresh}
    )


def refresh_star(lake: Lake, run_id: str, as_of: date) -> dict[str, RowCounts]:
    """Rebuild the dimensions and refresh the facts. ``dim_date`` is built from all Bronze trips."""
    dim_builders = {
        name: builder
        for name, builder in get_star_schema_builders(as_of).items()
        if name != FACT_TABLE
    }
    dim_builders["dim_date"] = lambda _: star.dim_date(
        read_bronze(lake, TRIPS.name), as_of
    )
    return build_gold(lake, stored(lake), run_id, dim_builders) | refresh_facts(
        lake, run_id, as_of
    )


class _IncrementalTotals:
    """Aggregates over completed trips. Each method refreshes its state table and then reads it."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._read = cache(lambda snapshot: snapshot.read(lake.spark))

    def per_driver(self) -> DataFrame:
        return self._per(
            "driver", ["driver_id"], "driver_rating", "trip_distance_miles"
        ).select(
            "driver_id",
            col("trips").alias("total_trips"),
            col("revenue").alias("total_revenue"),
            _mean("driver_rating").alias("average_rating"),
            _mean("trip_distance_miles").alias("avg_trip_distance"),
            size("days").cast("bigint").alias("active_days"),
            array_min("days").alias("first_trip_date"),
            array_max("days").alias("last_trip_date"),
        )

    def per_customer(self) -> DataFrame:
        return self._per("customer", ["customer_id"], "trip_distance_miles").select(
            "customer_id",
            col("trips").alias("total_rides"),
            col("revenue").alias("lifetime_value"),
            _mean("trip_distance_miles").alias("avg_trip_distance"),
            array_min("days").alias("first_ride_date"),
            array_max("days").alias("last_ride_date"),
            size("days").cast("bigint").alias("active_days"),
        )

    def per_hour(self) -> DataFrame:
        by_hour = self._per("hour_and_driver", ["pickup_hour", "driver_id"]).groupBy(
            "pickup_hour"
        )
        return by_hour.agg(
            F.sum("trips").alias("trip_count"),
            money_sum("revenue").alias("revenue"),
            count("driver_id").alias("distinct_drivers_active"),
        )

    def per_location(self) -> DataFrame:
        totals = self._per("location", ["pickup_location_id"])
        return totals.toDF("location_id", "trip_count", "revenue")

    def payment_usage(self) -> DataFrame:
        """Return payment counts per customer and method, rejoining only changed trip ID ranges."""
        keys = ["customer_id", "payment_method"]

        def count_usage(trips: DataFrame, payments: DataFrame) -> DataFrame:
            return marts.payment_usage(trips, payments).select(*keys, "usage_count")

        def apply_changes(totals: DataFrame, *changes: TableChange) -> DataFrame:
            snapshots = (
                snapshot for change in changes for snapshot in change.changed_parts()
            )
            trip_ids = union_all(
                self._read(snapshot).select("trip_id") for snapshot in snapshots
            )
            agg_exprs = [
                F.min("trip_id"),
                F.max("trip_id"),
                collect_set(id_range("trip_id")),
            ]
            min_id, max_id, ranges = trip_ids.agg(*agg_exprs).first()
            id_filter = col("trip_id").between(min_id, max_id) & id_range(
                "trip_id"
            ).isin(ranges)
            old_df = count_usage(
                *(self._read(change.before).filter(id_filter) for change in changes)
            )
            new_df = count_usage(
                *(self._read(change.after).filter(id_filter) for change in changes)
            )
            return _apply_deltas(totals, old_df, new_df, keys)

        return self._refreshed(
            "payments_per_customer", [TRIPS, PAYMENTS], count_usage, apply_changes
        )

    def _per(self, name: str, keys: Sequence[str], *averaged: str) -> DataFrame:
        aggregate = partial(_aggregate_trips, keys=keys, averaged=averaged)

        def apply_changes(totals: DataFrame, change: TableChange) -> DataFrame:
            if averaged:
                changed_days = [day for day in change.partitions if day]
                unchanged_days = F.filter(
                    "days", lambda day: ~day.cast("string").isin(changed_days)
                )
                totals = totals.withColumn("days", unchanged_days)
            old_df, new_df = (
                aggregate(self._read(snapshot)) for snapshot in change.changed_parts()
            )
            return _apply_deltas(totals, old_df, new_df, keys)

        return self._refreshed(f"trips_per_{name}", [TRIPS], aggregate, apply_changes)

    def _refreshed(
        self,
        name: str,
        sources: Sequence[Entity],
        recompute: Callable[..., DataFrame],
        apply_changes: Callable[..., DataFrame],
    ) -> DataFrame:
        """Refresh and read totals, committing source versions with them to avoid double counting."""
        table = self._lake.table(CONTROL, name)
        changes = [
            get_pending_change(self._lake.table(SILVER, e.table_name), table)
            for e in sources
        ]
        versions = {
            entity.table_name: change.version
            for entity, change in zip(sources, changes)
        }
        if any(change.is_total for change in changes) or _is_rebuild_cheaper(changes):
            table.overwrite(
                recompute(*(self._read(change.after) for change in changes)),
                marks=versions,
            )
        elif any(change.partitions for change in changes):
            table.overwrite(apply_changes(table.read(), *changes), marks=versions)
        return table.read()


def _is_rebuild_cheaper(changes: Sequence[TableChange]) -> bool:
    """Return whether the old and new rows of changed partitions outnumber all current rows."""
    delta_row_count = sum(
        snapshot.row_count for change in changes for snapshot in change.changed_parts()
    )
    return delta_row_count > sum(change.after.row_count for change in changes)


def _aggregate_trips(
    trips: DataFrame, keys: Sequence[str], averaged: Sequence[str]
) -> DataFrame:
    """Aggregate completed trip counts and revenue per key.

    If ``averaged`` columns are given, also include their sums and counts, and the distinct trip dates.
    """
    agg_exprs = [count("*").alias("trips"), money_sum("total_amount").alias("revenue")]
    for name in averaged:
        agg_exprs += [
            money_sum(name).alias(f"sum_of_{name}"),
            count(name).alias(f"count_of_{name}"),
        ]
    date_exprs = [collect_set("trip_date").alias("days")] if averaged else []
    return completed(trips).groupBy(*keys).agg(*agg_exprs, *date_exprs)


def _mean(col_name: str) -> Column:
    return ratio(col(f"sum_of_{col_name}") * 100, col(f"count_of_{col_name}") * 100)


def _apply_deltas(
    totals: DataFrame, old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Subtract ``old_df`` and add ``new_df``, dropping keys whose first measure (a count) is 0."""
    measures = {
        name: dtype for name, dtype in totals.dtypes if name not in (*keys, "days")
    }
    retractions = old_df.select(*keys, *((-col(name)).alias(name) for name in measures))
    agg_exprs = [
        F.sum(name).cast(dtype).alias(name) for name, dtype in measures.items()
    ]
    if "days" in totals.columns:
        agg_exprs.append(flatten(collect_list("days")).alias("days"))
    combined_df = totals.unionByName(new_df).unionByName(
        retractions, allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*keys).agg(*agg_exprs).filter(col(next(iter(measures))) > 0)
    )
