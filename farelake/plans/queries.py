"""Predefined end-to-end lake jobs that run on a directory of raw extracts."""

import uuid
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, substring_index

from farelake.bronze.bulk import backfill_history
from farelake.bronze.watermarks import WatermarkControl
from farelake.defaults import AS_OF, BASELINE_DATE, LOAD_TIME, RUN_DATE, RUN_ID
from farelake.functions.numbers import MONEY
from farelake.functions.times import timestamp
from farelake.gold.build import FACT_TABLE, MARTS, get_star_schema_builders
from farelake.gold.maintained import refresh_facts, refresh_marts
from farelake.plans.daily import (
    DailyRun,
    catch_up_silver,
    stage_log,
    bootstrap_from_watermarks,
)
from farelake.plans.replay import replay_bronze
from farelake.plans.totals import AMOUNT_COLUMNS, control_totals
from farelake.quality.gate import run_gate
from farelake.quality.suites import trip_rules
from farelake.session import parallel_map
from farelake.silver.deletes import apply_deletes
from farelake.silver.entities import ENTITIES, REVISED_ENTITIES, SILVER_TABLES, TRIPS
from farelake.silver.tables import load_silver, stored
from farelake.sources.lake import Lake
from farelake.sources.readers import (
    FolderSource,
    read_table,
    records_to_dataframe,
    split_by_load_date,
)
from farelake.sources.scratch import scratch_scope
from farelake.sources.snapshot import Snapshot
from farelake.versioning.maintenance import maintain_lake

# Primary key columns of each table that holds revenue.
_KEYS = {
    "silver_trips": ["trip_code"],
    "gold_driver_performance": ["driver_code"],
    "gold_customer_behavior": ["customer_code"],
    "gold_peak_hours": ["pickup_hour"],
    "gold_peak_zones": ["zone_name", "city"],
}

_COMPARISON_SCHEMA = f"""target string, rows_before bigint, rows_after bigint, amount_before {MONEY},
    amount_after {MONEY}"""

_LakeSnapshot = dict[str, Snapshot]


def _split_into_loads(
    spark: SparkSession, source_dir: str, *cutoffs: date
) -> list[dict[str, DataFrame]]:
    """Split the raw rows of all entities into one load per cutoff, plus one for the remainder."""
    splits = [
        split_by_load_date(read_table(spark, source_dir, name), *cutoffs)
        for name in ENTITIES
    ]
    return [dict(zip(ENTITIES, load)) for load in zip(*splits)]


def _land_and_cleanse(lake: Lake, load: dict[str, DataFrame], day: date) -> None:
    parallel_map(
        lake.spark,
        lambda name: backfill_history(lake, name, load[name], day, str(day)),
        load,
    )
    catch_up_silver(lake, f"load-{day}")


def _snapshot_lake(lake: Lake) -> _LakeSnapshot:
    """Return the current snapshot of every table, which stays readable after later commits."""
    return {name: table.snapshot() for name, table in lake.tables_by_sql_name().items()}


def _snapshot_totals(
    spark: SparkSession, snapshot: _LakeSnapshot, targets: list[str]
) -> list[dict[str, Any]]:
    return control_totals(spark, targets, lambda name: snapshot[name].read(spark))


def _compare_snapshots(
    spark: SparkSession, old: _LakeSnapshot, new: _LakeSnapshot, targets: list[str]
) -> list[dict]:
    return [
        {
            "target": before["target"],
            "rows_before": before["row_count"],
            "rows_after": after["row_count"],
            "amount_before": before["amount"],
            "amount_after": after["amount"],
        }
        for before, after in zip(
            _snapshot_totals(spark, old, targets), _snapshot_totals(spark, new, targets)
        )
    ]


def _get_layer(table: str) -> str:
    return table.partition("_")[0]


def daily_master_run(
    spark: SparkSession,
    source_dir: str,
    run_id: str = RUN_ID,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Bootstrap a scratch lake from watermarks, run the daily pipeline and report stage outputs."""
    source = FolderSource(spark, source_dir)
    lake = Lake.scratch(spark)
    bootstrap_from_watermarks(lake, source, "initial-load", run_date)
    stages = DailyRun(lake, source, run_id, run_date).execute()
    return stages.select("stage", "target", "row_count", "overall_score", "alert")


def daily_run_second_day(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load an empty lake the day before ``run_date`` and again on it, and report totals per run."""
    source = FolderSource(spark, source_dir)
    lake = Lake.scratch(spark)
    WatermarkControl(lake).start(at=datetime.min)
    first_cutoff = datetime.combine(run_date - timedelta(days=1), LOAD_TIME)
    runs = [
        DailyRun(
            lake,
            source,
            "day-1",
            first_cutoff.date(),
            until=first_cutoff,
            with_star=True,
        ),
        DailyRun(lake, source, "day-2", run_date, with_star=True),
    ]
    snapshots = []
    for run in runs:
        run.execute()
        snapshots.append(_snapshot_lake(lake))

    def count_second_day_rows(name: str) -> int:
        is_after_cutoff = col("modified_date") > timestamp(first_cutoff)
        return snapshots[1][name].read(spark).filter(is_after_cutoff).count()

    new_row_counts = [
        {name: snapshots[0][name].row_count for name in SILVER_TABLES},
        dict(
            zip(
                SILVER_TABLES, parallel_map(spark, count_second_day_rows, SILVER_TABLES)
            )
        ),
    ]
    metrics = [
        {"run_id": run.run_id, "new_rows": counts.get(totals["target"]), **totals}
        for run, snapshot, counts in zip(runs, snapshots, new_row_counts)
        for totals in _snapshot_totals(
            spark,
            snapshot,
            [*SILVER_TABLES, *MARTS, *get_star_schema_builders(run_date)],
        )
    ]
    schema = f"run_id string, target string, row_count bigint, new_rows bigint, amount {MONEY}"
    log_df = stage_log(lake).read().withColumnRenamed("row_count", "logged_rows")
    return log_df.join(
        records_to_dataframe(spark, metrics, schema), ["run_id", "target"], "left"
    ).select(
        substring_index("run_id", "-", -1).cast("bigint").alias("run_no"),
        "stage",
        "target",
        coalesce("row_count", "logged_rows").alias("row_count"),
        "new_rows",
        "amount",
        "overall_score",
    )


def hard_deletes_to_gold(
    spark: SparkSession,
    source_dir: str,
    second_batch_from: datetime = datetime(2026, 9, 1),
    baseline: date = BASELINE_DATE,
) -> DataFrame:
    """Apply change feed deletes in two batches, replay later loads and compare control totals."""
    lake, (full_load,) = Lake.scratch(spark), _split_into_loads(spark, source_dir)
    changes = read_table(spark, source_dir, "trip_changes")
    is_first = col("changed_at") < timestamp(second_batch_from)

    def refresh_gold(run_id: str) -> _LakeSnapshot:
        with scratch_scope(spark):
            refresh_marts(lake, run_id)
            refresh_facts(lake, run_id, RUN_DATE)
        return _snapshot_lake(lake)

    load_silver(lake, full_load, "initial-load")
    before = refresh_gold("initial-load")
    for batch_id, batch in enumerate(
        (changes.filter(is_first), changes.filter(~is_first)), start=1
    ):
        apply_deletes(lake, batch, f"deletes-{batch_id}")
    load_silver(
        lake, {"trips": split_by_load_date(full_load["trips"], baseline)[1]}, "resent"
    )
    after = refresh_gold(RUN_ID)
    comparison = _compare_snapshots(
        spark, before, after, [TRIPS.table_name, FACT_TABLE, *MARTS]
    )
    return records_to_dataframe(spark, comparison, _COMPARISON_SCHEMA)


def replay_from_bronze(
    spark: SparkSession, source_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Replay Bronze with the revised cleansing rules and report the changes to each table."""
    lake, (full_load,) = Lake.scratch(spark), _split_into_loads(spark, source_dir)
    with scratch_scope(spark):
        _land_and_cleanse(lake, full_load, RUN_DATE)
        refresh_marts(lake, "initial-load")
    before = _snapshot_lake(lake)
    replay_bronze(lake, run_id, REVISED_ENTITIES)
    after = _snapshot_lake(lake)

    def count_repriced_rows(name: str) -> int:
        old_df, new_df = (
            snapshot[name]
            .read(spark)
            .select(*_KEYS[name], col(AMOUNT_COLUMNS[name]).alias(label))
            for label, snapshot in (("old", before), ("new", after))
        )
        return old_df.join(new_df, _KEYS[name]).filter("old != new").count()

    counts = dict(zip(_KEYS, parallel_map(spark, count_repriced_rows, _KEYS)))
    comparison = _compare_snapshots(spark, before, after, [*SILVER_TABLES, *MARTS])
    report = [{**row, "rows_repriced": counts.get(row["target"])} for row in comparison]
    return records_to_dataframe(
        spark, report, f"{_COMPARISON_SCHEMA}, rows_repriced bigint"
    )


def catalog_lasting_names(
    spark: SparkSession, source_dir: str, baseline: date = BASELINE_DATE
) -> DataFrame:
    """Register Silver and Gold in the catalog and query them from a new session after each load."""
    schema_template = f"lake_{uuid.uuid4().hex[:12]}_{{layer}}"
    lake = Lake.scratch(spark, catalog_schema=schema_template)
    report = []
    names = {
        n: f"{schema_template.format(layer=_get_layer(n))}.{n}"
        for n in (*SILVER_TABLES, *MARTS)
    }
    for phase, load in enumerate(
        _split_into_loads(spark, source_dir, baseline), start=1
    ):
        with scratch_scope(spark):
            load_silver(lake, load, f"phase-{phase}")
            refresh_marts(lake, f"phase-{phase}")
        session = spark.newSession()
        metrics = control_totals(
            session, names, lambda n: session.table(names[n]), AMOUNT_COLUMNS
        )
        for totals in metrics:
            name = totals["target"]
            tags = dict(session.sql(f"SHOW TBLPROPERTIES {names[name]}").collect())
            labels = {"phase": phase, "table_name": name, "layer": _get_layer(name)}
            report.append(
                {**labels, **totals, **tags, "has_pii": tags["has_pii"] == "true"}
            )
    schema = f"""phase bigint, table_name string, layer string, row_count bigint, amount {MONEY},
        owner_tag string, refresh_tag string, has_pii boolean"""
    return records_to_dataframe(spark, report, schema)


def lake_nightly_optimize(
    spark: SparkSession, source_dir: str, baseline: date = BASELINE_DATE
) -> DataFrame:
    """Load a lake in two batches, compact and cluster it, and report row and file counts."""
    lake = Lake.scratch(spark)
    with scratch_scope(spark):
        for day, load in zip(
            (baseline, RUN_DATE), _split_into_loads(spark, source_dir, baseline)
        ):
            _land_and_cleanse(lake, load, day)
        silver = stored(lake)
        run_gate(
            lake,
            silver("trips"),
            trip_rules(silver, AS_OF),
            RUN_ID,
            "Silver",
            "silver_trips",
        )
        refresh_marts(lake, RUN_ID)
    before = _snapshot_lake(lake)
    maintain_lake(lake)
    after = _snapshot_lake(lake)

    labels = {
        **{f"bronze_{name}": ("bronze", name) for name in ENTITIES},
        "quarantine_silver_trips": ("gate", "dq_quarantine_trips"),
        **{name: (_get_layer(name), name) for name in (*SILVER_TABLES, *MARTS)},
    }

    def add_file_counts(totals: dict[str, Any]) -> dict[str, Any]:
        name = totals["target"]
        old, new = (
            len(snapshot[name].read(spark).inputFiles()) for snapshot in (before, after)
        )
        stage, target = labels[name]
        return {
            **totals,
            "stage": stage,
            "target": target,
            "files_before": old,
            "files_after": new,
        }

    schema = f"""stage string, target string, row_count bigint, amount {MONEY},
        files_before bigint, files_after bigint"""
    report = parallel_map(
        spark, add_file_counts, _snapshot_totals(spark, after, list(labels))
    )
    return records_to_dataframe(spark, report, schema)
