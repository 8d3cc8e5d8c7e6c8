"""Build and publish Gold tables."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farelake.functions.times import timestamp, utc_now
from farelake.gold import marts, star
from farelake.monitoring.audit import run_job
from farelake.operators.incremental import MaintainedAggregate
from farelake.operators.merge import RowCounts
from farelake.silver.tables import SilverReader
from farelake.sources.lake import GOLD, Lake
from farelake.sources.table import Table

TableBuilder = Callable[[SilverReader], DataFrame]

MARTS: dict[str, TableBuilder] = {
    "gold_driver_performance": lambda read: marts.build_driver_performance(
        read("trips"), read("drivers")
    ),
    "gold_customer_behavior": lambda read: marts.build_customer_behavior(
        read("trips"), read("customers"), read("payments")
    ),
    "gold_peak_hours": lambda read: marts.build_peak_hours(
        read("trips"), read("drivers")
    ),
    "gold_peak_zones": lambda read: marts.build_peak_zones(
        read("trips"), read("locations")
    ),
}

# The trip count and revenue columns of each mart.
CONTROL_TOTALS = {
    "gold_driver_performance": ("total_trips", "total_revenue"),
    "gold_customer_behavior": ("total_rides", "lifetime_value"),
    "gold_peak_hours": ("trip_count", "revenue"),
    "gold_peak_zones": ("pickup_count", "zone_revenue"),
}

FACT_TABLE = "fact_trips"

# Daily marts that are updated incrementally from Silver trips instead of being rebuilt.
DRIVER_DAILY = MaintainedAggregate(
    "gold_driver_daily",
    keys=("driver_id", "trip_date"),
    measures={"daily_trips": "count(*)", "daily_revenue": "sum(total_amount)"},
    where="trip_status = 'COMPLETED'",
)
LOCATION_DAILY = MaintainedAggregate(
    "gold_location_daily",
    keys=("trip_date", "pickup_location_id"),
    measures={"trip_count": "count(*)", "revenue": "sum(total_amount)"},
    where="trip_status = 'COMPLETED'",
)

AUDIT_COLUMNS = ("_ingestion_run_id", "_gold_processed_ts")


def get_star_schema_builders(as_of: date) -> dict[str, TableBuilder]:
    """Return the fact and dimension builders. Pickups after ``as_of`` have no ``dim_date`` row."""
    return {
        FACT_TABLE: lambda read: star.fact_trips(
            read("trips"), *map(read, star.DIMENSIONS), as_of
        ),
        "dim_driver": lambda read: star.dim_driver(read("drivers"), read("locations")),
        "dim_customer": lambda read: star.dim_customer(
            read("customers"), read("locations")
        ),
        "dim_location": lambda read: star.dim_location(read("locations")),
        "dim_date": lambda read: star.dim_date(read("trips"), as_of),
    }


def get_gold_table(lake: Lake, name: str) -> Table:
    """Return a Gold table. The fact table is partitioned by trip date for partition pruning."""
    return lake.table(GOLD, name, "trip_date" if name == FACT_TABLE else None)


def add_audit_columns(df: DataFrame, run_id: str) -> DataFrame:
    """Add the run ID and processing timestamp to each row."""
    return df.withColumns(dict(zip(AUDIT_COLUMNS, (lit(run_id), timestamp(utc_now())))))


def publish(lake: Lake, name: str, df: DataFrame, run_id: str) -> Table:
    """Overwrite a Gold table, reset its incremental refresh state and register it for SQL."""
    table = get_gold_table(lake, name)
    cleared_marks = dict.fromkeys(table.version().marks) if table.exists() else None
    table.overwrite(add_audit_columns(df, run_id), evolve=True, marks=cleared_marks)
    lake.register(GOLD, table)
    return table


def build_gold(
    lake: Lake,
    read_silver: SilverReader,
    run_id: str,
    builders: Mapping[str, TableBuilder] = MARTS,
) -> dict[str, RowCounts]:
    """Rebuild a set of Gold tables concurrently and record each in the audit log."""

    def build_table(name: str) -> RowCounts:
        row_count = (
            publish(lake, name, builders[name](read_silver), run_id)
            .snapshot()
            .row_count
        )
        return RowCounts(processed=row_count, inserted=row_count)

    tasks = {name: partial(build_table, name) for name in builders}
    return run_job(lake, run_id, "build_marts", ("Silver", "Gold"), tasks)
