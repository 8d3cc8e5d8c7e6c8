"""The daily pipeline: source to Bronze, Silver, quality gate and Gold under one run ID.

Each stage's outcome is logged. Rerunning a run ID skips the stages that have succeeded, and every
stage is idempotent. After the first day, each stage processes only the trip dates affected by that
day's load.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when, zeroifnull

from farelake import defaults
from farelake.bronze.bulk import backfill_history
from farelake.bronze.ingest import (
    get_bronze_table,
    filter_changed_between,
    ingest,
    ingest_from_control_table,
)
from farelake.bronze.watermarks import WatermarkControl
from farelake.functions.times import utc_now
from farelake.gold.maintained import refresh_marts, refresh_star
from farelake.monitoring.alerts import PIPELINE_FAILURE, raise_alert
from farelake.monitoring.audit import (
    FAILED,
    SUCCEEDED,
    AuditLog,
    audit_id,
    audit_log,
    format_error,
)
from farelake.quality.gate import GateMode, enforce_threshold
from farelake.quality.lake_gate import check_changed_trips
from farelake.session import parallel_map
from farelake.silver.entities import ENTITIES, Entity
from farelake.silver.tables import load_silver
from farelake.sources.lake import GOLD, SILVER, Lake
from farelake.sources.readers import Source, records_to_dataframe
from farelake.sources.scratch import scratch_scope
from farelake.sources.table import commits_of_run

FLOW_NAME = "daily_master"

# One row per attempt, stage and table written; a failed stage has one row without a target.
STAGE_SCHEMA = """
    audit_id bigint, run_id string, attempt bigint, stage string, target string,
    start_time timestamp_ntz, end_time timestamp_ntz, run_status string, row_count bigint,
    overall_score decimal(5,2), alert boolean, error_message string"""

# Checkpoint key under which a Silver table records the last Bronze version it processed.
BRONZE_VERSION = "bronze_version"

Outputs = list[dict[str, Any]]


def stage_log(lake: Lake) -> AuditLog:
    """Return the stage-level audit log for all daily runs."""
    return audit_log(lake, "stage_audit", STAGE_SCHEMA)


def bootstrap_from_watermarks(
    lake: Lake,
    source: Source,
    run_id: str,
    run_date: date,
    entities: Mapping[str, Entity] = ENTITIES,
) -> None:
    """Bootstrap a new lake from another loader's watermark control table.

    Backfills Bronze and Silver with each table's rows up to its watermark, or all if it has none.
    """
    control = WatermarkControl(lake)
    control.adopt(source.read("watermark_control"))
    watermarks = control.active()

    def backfill_table(name: str) -> None:
        df = filter_changed_between(source.read(name), None, watermarks.get(name))
        backfill_history(lake, name, df, run_date - timedelta(days=1))

    parallel_map(lake.spark, backfill_table, entities)
    catch_up_silver(lake, run_id, entities)


def catch_up_silver(
    lake: Lake, run_id: str, entities: Mapping[str, Entity] = ENTITIES
) -> None:
    """Upsert unprocessed Bronze files into Silver, whichever run or backfill wrote them."""
    batches, checkpoints = {}, {}
    for name, entity in entities.items():
        bronze = get_bronze_table(lake, name)
        if not bronze.exists():
            batches[name] = records_to_dataframe(lake.spark, [], entity.source.ddl)
            continue
        last_version = lake.table(SILVER, entity.table_name).mark(BRONZE_VERSION)
        processed = (
            ()
            if last_version is None
            else bronze.rearranged(last_version).snapshot.folders
        )
        current = bronze.version()
        batches[name] = current.snapshot.without(processed).read(lake.spark)
        checkpoints[name] = {BRONZE_VERSION: current.number}
    load_silver(lake, batches, run_id, entities=entities, marks=checkpoints)


@dataclass(frozen=True)
class DailyRun:
    """A daily load from a source into a lake, limited to rows changed up to ``until`` if set."""

    lake: Lake
    source: Source
    run_id: str
    run_date: date
    trigger: str = "Manual"
    threshold: int = defaults.QUALITY_THRESHOLD
    gate_mode: GateMode = GateMode.ALERT
    entities: Mapping[str, Entity] = field(default_factory=ENTITIES.copy)
    until: datetime | None = None
    with_star: bool = False

    def execute(self) -> DataFrame:
        """Run the pending stages in order and return this run's stage log entries.

        If a stage fails, log it, raise an alert and re-raise the error, ending the attempt.
        """
        succeeded = collect_set(when(col("run_status") == SUCCEEDED, col("stage")))
        attempts, completed = (
            self.progress().agg(zeroifnull(F.max("attempt")), succeeded).first()
        )
        stages = {
            "bronze": self._land,
            "silver": self._cleanse,
            "gate": self._check,
            "gold": self._publish,
            **({"star": self._publish_star} if self.with_star else {}),
        }
        attempt, run_start = attempts + 1, utc_now()
        for stage, run_stage in stages.items():
            if stage in completed:
                continue
            stage_start = utc_now()
            try:
                with commits_of_run(self.run_id), scratch_scope(self.lake.spark):
                    outputs = run_stage()
            except Exception as error:
                self._log_failure(attempt, stage, stage_start, error)
                self._log_run(run_start, f"{stage}: {format_error(error)}")
                raise
            entries = [
                self._entry(attempt, stage, stage_start, SUCCEEDED, o) for o in outputs
            ]
            stage_log(self.lake).record(entries)
        self._log_run(run_start)
        return self.progress()

    def progress(self) -> DataFrame:
        """Return this run's stage log entries."""
        return stage_log(self.lake).read().filter(col("run_id") == self.run_id)

    def _land(self) -> Outputs:
        args = (self.lake, self.source, self.run_id, self.run_date)
        results = ingest(*args, until=self.until, trigger=self.trigger)
        # Later stages only need the declared sources, so failures in the others do not block them.
        ingest_from_control_table(
            *args, skipped=ENTITIES, until=self.until, trigger=self.trigger
        )
        row_counts = {result.table: result.rows_written for result in results}
        return [
            {"target": name, "row_count": row_counts.get(name, 0)}
            for name in self.entities
        ]

    def _cleanse(self) -> Outputs:
        catch_up_silver(self.lake, self.run_id, self.entities)
        return self._row_counts(
            SILVER, (entity.table_name for entity in self.entities.values())
        )

    def _check(self) -> Outputs:
        as_of = datetime.combine(self.run_date, defaults.LOAD_TIME)
        report = check_changed_trips(self.lake, self.run_id, as_of)
        enforce_threshold(
            self.lake, report, self.run_id, self.threshold, self.gate_mode
        )
        return [
            {
                "target": "dq_quarantine_trips",
                "row_count": sum(result.failed for result in report.results),
                "overall_score": report.overall_score,
                "alert": report.overall_score < self.threshold,
            }
        ]

    def _publish(self) -> Outputs:
        return self._row_counts(GOLD, refresh_marts(self.lake, self.run_id))

    def _publish_star(self) -> Outputs:
        return self._row_counts(
            GOLD, refresh_star(self.lake, self.run_id, self.run_date)
        )

    def _row_counts(self, layer: str, names: Iterable[str]) -> Outputs:
        tables = [self.lake.table(layer, name) for name in names]
        return [
            {"target": table.name, "row_count": table.snapshot().row_count}
            for table in tables
        ]

    def _entry(
        self,
        attempt: int,
        stage: str,
        start_time: datetime,
        status: str,
        output: dict[str, Any],
    ) -> dict[str, Any]:
        return {
            "audit_id": audit_id(self.run_id, attempt, stage, output.get("target")),
            "run_id": self.run_id,
            "attempt": attempt,
            "stage": stage,
            "start_time": start_time,
            "end_time": utc_now(),
            "run_status": status,
            **output,
        }

    def _log_failure(
        self, attempt: int, stage: str, start_time: datetime, error: Exception
    ) -> None:
        reason = format_error(error)
        entry = self._entry(
            attempt, stage, start_time, FAILED, {"error_message": reason}
        )
        stage_log(self.lake).record([entry])
        raise_alert(
            self.lake,
            PIPELINE_FAILURE,
            entry["audit_id"],
            self.run_id,
            FLOW_NAME,
            reason,
        )

    def _log_run(self, start_time: datetime, error: str | None = None) -> None:
        end_time = utc_now()
        entry = {
            "audit_id": audit_id(FLOW_NAME, self.run_id, start_time),
            "flow_name": FLOW_NAME,
            "run_id": self.run_id,
            "trigger_type": self.trigger,
            "source_table": "ALL",
            "start_time": start_time,
            "end_time": end_time,
            "run_status": FAILED if error else SUCCEEDED,
            "error_message": error,
            "created_date": end_time,
        }
        audit_log(self.lake, "run_audit").record([entry])
