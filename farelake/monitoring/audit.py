"""Append-only audit logs for runs, jobs and data quality rules."""

import hashlib
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from farelake.functions.times import seconds_between, utc_now
from farelake.operators.merge import RowCounts
from farelake.session import parallel_map
from farelake.sources.jdbc import DatabaseTable
from farelake.sources.lake import CONTROL, Lake
from farelake.sources.readers import records_to_dataframe
from farelake.sources.schemas import SCHEMAS
from farelake.sources.table import Table, commits_of_run

SUCCEEDED = "Succeeded"
FAILED = "Failed"
RUNNING = "Running"


class AuditLog:
    """A fixed-schema log backed by a lake table or a database table.

    The log is append-only: existing entries are never updated.
    """

    def __init__(
        self,
        store: Table | DatabaseTable,
        schema: str,
        keys: Sequence[str] = ("audit_id",),
    ):
        self.store = store
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)

    def append(
        self, entries: DataFrame, run_ids: Collection[str] | None = None
    ) -> None:
        """Append entries whose keys are not already in the log, making retries idempotent.

        Values are cast to the log's schema, including all-null and missing columns. Pass
        ``run_ids`` when the entries' runs are known, to skip scanning files from other runs.
        """
        input_columns = entries.columns
        new_df = entries.selectExpr(
            *(
                f"CAST({f.name if f.name in input_columns else 'NULL'} AS {f.dataType.simpleString()})"
                f" AS {f.name}"
                for f in self.schema
            )
        )
        if self.store.exists():
            existing_df = self.store.read()
            if run_ids is not None:
                existing_df = existing_df.filter(col("run_id").isin(*run_ids))
            new_df = new_df.join(existing_df.select(self.keys), self.keys, "left_anti")
        self._add(new_df)

    def record(self, entries: Sequence[Mapping[str, Any]]) -> None:
        """Append a small batch of new entries without checking the log for duplicates."""
        if entries:
            self._add(records_to_dataframe(self.store.spark, entries, self.schema))

    def record_once(self, entries: Sequence[Mapping[str, Any]]) -> None:
        """Append a small batch of entries, skipping any logged by an earlier attempt."""
        if entries:
            run_ids = {entry.get("run_id") for entry in entries}
            entries_df = records_to_dataframe(self.store.spark, entries, self.schema)
            self.append(entries_df, None if None in run_ids else run_ids)

    def read(self) -> DataFrame:
        """Return all entries, adding ``duration_seconds`` if the log has start and end times."""
        if not self.store.exists():
            entries = records_to_dataframe(self.store.spark, [], self.schema)
        elif isinstance(self.store, DatabaseTable):
            # JDBC writes commit per task, so a retried task can insert duplicates.
            entries = self.store.read().dropDuplicates(self.keys)
        else:
            entries = self.store.read()
        if "end_time" not in self.schema.names:
            return entries
        return entries.withColumn(
            "duration_seconds", seconds_between("start_time", "end_time")
        )

    def _add(self, entries: DataFrame) -> None:
        # Commit outside the run so that rolling it back preserves its audit entries.
        with commits_of_run(None):
            self.store.append(entries)


def audit_log(
    lake: Lake,
    name: str,
    schema: str | None = None,
    keys: Sequence[str] = ("audit_id",),
) -> AuditLog:
    """Return a log, such as ``run_audit``, from the lake's control database or control folder."""
    schema = schema or SCHEMAS[name]
    database = lake.control_database
    store = database.table(name, schema) if database else lake.table(CONTROL, name)
    return AuditLog(store, schema, keys)


def audit_id(*key_parts: Any) -> int:
    """Return a deterministic, non-negative 63-bit ID from the values that identify an event."""
    digest = hashlib.blake2b(repr(key_parts).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def format_error(error: Exception) -> str:
    """Format an exception for the audit logs."""
    return f"{type(error).__name__}: {error}"


def run_job(
    lake: Lake,
    run_id: str,
    job_name: str,
    layers: tuple[str, str],
    tasks: Mapping[str, Callable[[], RowCounts]],
) -> dict[str, RowCounts]:
    """Run each target table's task in parallel and log one ``job_audit`` row per table.

    A failed task does not stop the others. All errors are logged, then the first is re-raised.
    """
    errors: list[Exception] = []
    counts_by_target: dict[str, RowCounts] = {}

    def run_task(target: str) -> dict[str, Any]:
        start_time = utc_now()
        try:
            row_counts = counts_by_target[target] = tasks[target]()
            outcome = {
                "run_status": SUCCEEDED,
                "records_processed": row_counts.processed,
                "records_inserted": row_counts.inserted,
                "records_updated": row_counts.updated,
                "records_deleted": row_counts.deleted,
            }
        except Exception as error:
            errors.append(error)
            outcome = {"run_status": FAILED, "error_message": format_error(error)}
        end_time = utc_now()
        return {
            "audit_id": audit_id(job_name, run_id, target, start_time),
            "job_name": job_name,
            "run_id": run_id,
            "cluster_id": lake.spark.sparkContext.applicationId,
            "layer_from": layers[0],
            "layer_to": layers[1],
            "target_table": target,
            "start_time": start_time,
            "end_time": end_time,
            "created_date": end_time,
            **outcome,
        }

    audit_log(lake, "job_audit").record(parallel_map(lake.spark, run_task, tasks))
    if errors:
        raise errors[0]
    return {target: counts_by_target[target] for target in tasks}
