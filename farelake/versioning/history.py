"""History, time travel, restores and clones of versioned tables."""

from bisect import bisect_right
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from farelake.sources.readers import records_to_dataframe
from farelake.sources.table import Table, Version, VersionUnavailable

HISTORY_SCHEMA = """
    version bigint, committed_at timestamp_ntz, operation string, row_count bigint,
    rows_added bigint, rows_updated bigint, rows_removed bigint, restored_from bigint,
    source_table string, source_version bigint, run_id string"""


def history(table: Table) -> DataFrame:
    """Return one row per table version. Metrics that an operation does not report are null."""
    records = [
        {
            "version": version.number,
            "committed_at": version.committed_at,
            "operation": version.operation,
            "row_count": version.snapshot.row_count,
            "run_id": version.run_id,
            **version.details,
        }
        for version in table.versions()
    ]
    return records_to_dataframe(table.spark, records, HISTORY_SCHEMA)


def get_version_as_of(table: Table, timestamp: datetime) -> int | None:
    """Return the latest version committed at or before ``timestamp``, or ``None`` if none was."""
    version_numbers = range(table.version().number + 1)
    commit_count = bisect_right(
        version_numbers,
        timestamp,
        key=lambda number: table.version(number).committed_at,
    )
    return commit_count - 1 if commit_count else None


def read_as_of(table: Table, timestamp: datetime) -> DataFrame:
    """Read the table as of ``timestamp``."""
    number = get_version_as_of(table, timestamp)
    if number is None:
        raise VersionUnavailable(
            f"Table {table.name} had no version yet at {timestamp}"
        )
    return table.read(number)


def restore(
    table: Table, number: int | None, undoes: str | None = None, **commit_kwargs: Any
) -> Version:
    """Commit an earlier version's files as a new version, which can itself be reverted.

    ``number=None`` restores the empty state before version 0. ``undoes`` is the id of the run being
    rolled back, if any.
    """
    snapshot = replace(table.snapshot(), folders=())
    marks = dict.fromkeys(table.version().marks)
    if number is not None:
        snapshot = table.snapshot(number)
        marks.update(table.version(number).marks)
    details = {"restored_from": number, "undoes": undoes}
    return table.commit(
        snapshot, "RESTORE", details=details, marks=marks, **commit_kwargs
    )


def shallow_clone(source: Table, path: str, number: int | None = None) -> Table:
    """Create a table with its own history that references the source's files without copying them.

    Changes to either table are not visible in the other, but the clone breaks if the source deletes
    files that it still references. Use ``deep_clone`` for a durable copy.
    """
    clone = _create_clone_target(source, path, number)
    clone.commit(
        source.snapshot(number),
        "SHALLOW CLONE",
        details=_get_source_metadata(source, number),
    )
    return clone


def deep_clone(source: Table, path: str, number: int | None = None) -> Table:
    """Create an independent copy of a table version, with its data, schema and partitioning."""
    clone = _create_clone_target(source, path, number)
    staged = clone.stage(source.read(number), keep_layout=True)
    clone.commit(staged, "DEEP CLONE", details=_get_source_metadata(source, number))
    return clone


def _create_clone_target(source: Table, path: str, number: int | None) -> Table:
    snapshot = source.snapshot(number)
    required_columns = [field.name for field in snapshot.schema if not field.nullable]
    table = Table(source.spark, path, snapshot.partition_by, required_columns)
    if table.exists():
        raise FileExistsError(f"There is already a table at {path}")
    return table


def _get_source_metadata(source: Table, number: int | None) -> dict[str, Any]:
    return {
        "source_table": source.path,
        "source_version": source.version(number).number,
    }
