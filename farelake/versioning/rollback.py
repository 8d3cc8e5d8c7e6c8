"""Rollback of an entire pipeline run that succeeded but loaded bad data."""

from functools import partial

from farelake.monitoring.audit import run_job
from farelake.operators.merge import RowCounts
from farelake.sources.lake import Lake
from farelake.sources.table import LAYOUT_OPERATIONS, Table
from farelake.versioning.history import restore


class RollbackRefusedError(RuntimeError):
    """Raised when a run cannot be rolled back. No table is modified."""


def roll_back(lake: Lake, run_id: str) -> list[str]:
    """Restore every table modified by a run to its pre-run version and return the table names.

    This includes the watermarks and Bronze, so the next run re-extracts the same rows; the bad rows
    remain readable in Bronze's history. The rollback is metadata-only and idempotent, and preserves
    log entries. Later changes to these tables must be rolled back first.
    """
    tables = lake.tables_by_sql_name()
    first_versions = {
        name: _find_first_active_version(run_id, table)
        for name, table in tables.items()
    }
    target_versions = {
        name: n - 1 if n else None
        for name, n in first_versions.items()
        if n is not None
    }
    for name, number in target_versions.items():
        if number is not None and tables[name].is_expired(number):
            raise RollbackRefusedError(
                f"The state of {name} before run {run_id} has expired"
            )

    def restore_table(name: str) -> RowCounts:
        return RowCounts(
            restore(
                tables[name], target_versions[name], undoes=run_id
            ).snapshot.row_count
        )

    tasks = {name: partial(restore_table, name) for name in target_versions}
    return list(run_job(lake, run_id, "roll_back", ("Bronze", "Gold"), tasks))


def _find_first_active_version(run_id: str, table: Table) -> int | None:
    """Return the run's earliest version that is still in effect, or ``None`` if there is none."""
    first_version = None
    has_later_changes = False
    number = table.next_number() - 1
    while number is not None and number >= 0:
        version = table.version(number)
        number = number - 1
        if version.details.get("undoes"):
            number = version.details["restored_from"]
        elif version.run_id == run_id:
            if has_later_changes:
                raise RollbackRefusedError(
                    f"{table.name} has changed since run {run_id}"
                )
            first_version = version.number
        elif table.is_expired(version.number):
            break
        elif version.operation not in LAYOUT_OPERATIONS:
            has_later_changes = True
    return first_version
