"""Row-level operations on a stored table: upsert, synchronize and delete.

Changes are matched against the table's key columns only. Only partitions with updated or deleted
rows are rewritten, new rows are appended, and everything is published in a single commit.
Keys must be unique in the table and never null.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from farelake.operators.diff import compare_rows
from farelake.operators.placement import (
    DELETION,
    deduplicate_per_partition,
    place,
    summarize_keys,
    build_key_overrides,
    with_deletion,
)
from farelake.operators.sizing import is_small
from farelake.session import run_concurrently
from farelake.sources.scratch import materialize, scratch_scope
from farelake.sources.snapshot import Snapshot, partition_label
from farelake.sources.table import Table

# Merge actions. Deleting a key that is absent from the table is a no-op.
_ACTIONS = _INSERT, _UPDATE, _DELETE, _ABSENT = "insert", "update", "delete", "absent"


@dataclass(frozen=True)
class RowCounts:
    """Counts of the rows a job read and the changes it made to its target."""

    processed: int | None = None
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    rejected: int = 0
    superseded: int | None = None


def upsert(
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    delete_when: Column | None = None,
    tombstones: Table | None = None,
    to_table_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    **commit: Any,
) -> RowCounts:
    """Upsert each key's latest incoming row if it is newer, by ``order_by``, than the stored row.

    A row matching ``delete_when`` deletes its key unless the stored row is newer. It is also
    recorded in ``tombstones``, which stops late-arriving older rows from reinserting the key. The
    operation is therefore idempotent and independent of batching and arrival order.

    ``to_table_rows`` maps incoming rows to the table's schema and must pass other columns through.
    ``incoming`` is read more than once, so materialize a live source first.
    """
    commit.setdefault("number", table.next_number())
    is_delete = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
    sequence = struct(*order_by)
    processed, low, high = incoming.agg(
        count("*"), F.min(keys[0]), F.max(keys[0])
    ).first()
    if not processed and table.exists():
        noop_plan = _MergePlan(incoming, dict.fromkeys(_ACTIONS, 0), set())
        counts = noop_plan.commit(table, replace(table.snapshot(), folders=()), commit)
        return replace(counts, processed=0)
    batch = _BatchKeys(
        incoming.select(*keys), col(keys[0]).between(lit(low), lit(high))
    )
    partition_by = table.partition_by
    source_df = to_table_rows(with_deletion(incoming, is_delete))
    key_summary = summarize_keys(source_df, partition_by, keys, order_by)
    key_summary = _with_stored_state(key_summary, table, batch, sequence)
    key_summary = _with_tombstone(key_summary, tombstones, batch, sequence)
    max_per_key = zeroifnull(F.max("_rows")).alias("most_per_key")
    with _plan_merge(
        _with_merge_action(key_summary), max_per_key, needed=col("_needs_verdict")
    ) as plan:
        rejected = plan.actions[_DELETE] + plan.actions[_ABSENT]

        def append_tombstones() -> None:
            if tombstones is not None and rejected:
                deletes = plan.rows.filter(col("_action").isin(_DELETE, _ABSENT))
                new_deletes = deletes.filter(~equal_null("_sequence", "_tombstone"))
                tombstones.append(
                    new_deletes.select(f"{DELETION}.*").hint("rebalance"), evolve=True
                )

        def stage_changes() -> Snapshot:
            if plan.changes_nothing(table):
                return replace(table.snapshot(), folders=())
            stored_df, total_rows = None, processed
            if plan.rewritten:
                affected = table.snapshot().only(
                    lambda folder: folder.partition in plan.rewritten
                )
                stored_df = affected.read(table.spark)
                total_rows = total_rows + affected.row_count
            is_stale = isnull("_action")
            merged_df = deduplicate_per_partition(
                source_df.drop(DELETION),
                build_key_overrides(
                    plan.rows, source_df, partition_by, keys, is_stale, "_stored_place"
                ),
                partition_by,
                keys,
                order_by,
                total_rows,
                plan.figures["most_per_key"],
                stored_df,
            )
            return table.stage(merged_df, keep_layout=True)

        _, staged = run_concurrently(table.spark, append_tombstones, stage_changes)
    return replace(
        plan.commit(table, staged, commit), processed=processed, rejected=rejected
    )


def synchronize(
    table: Table,
    stored_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    **commit: Any,
) -> RowCounts:
    """Sync the table subset ``stored_df`` to ``source_df``, skipping rows equal in ``columns``."""
    commit.setdefault("number", table.next_number())
    partition_by = table.snapshot().partition_by
    action = expr(
        f"CASE change_type WHEN 'added' THEN '{_INSERT}' WHEN 'removed' THEN '{_DELETE}'"
        f" ELSE '{_UPDATE}' END"
    )
    changes = compare_rows(stored_df, source_df, keys, columns).select(
        *keys,
        *(f"new.{name}" for name in source_df.columns if name not in keys),
        action.alias("_action"),
        partition_label(partition_by and f"old.{partition_by}"),
    )
    with _plan_merge(changes) as plan:
        staged = plan.stage(table, plan.rows.drop("_partition"), keys)
    return plan.commit(table, staged, commit)


def delete_where(table: Table, condition: Column, **commit: Any) -> RowCounts:
    """Delete rows matching ``condition``, rewriting only the partitions that contain them."""
    commit.setdefault("number", table.next_number())
    matched = table.read().filter(condition)
    counts = dict(
        matched.groupBy(partition_label(table.snapshot().partition_by))
        .count()
        .collect()
    )
    staged = table.stage(
        table.read(partitions=counts).filter(~condition.eqNullSafe(True))
    )
    details = {"rows_removed": sum(counts.values())}
    table.commit(
        staged, "DELETE", lambda f: f.partition not in counts, details, **commit
    )
    return RowCounts(deleted=details["rows_removed"])


@dataclass(frozen=True)
class _MergePlan:
    """Changed rows, their counts per ``_action``, and the partitions to rewrite."""

    rows: DataFrame
    actions: Mapping[str, int]
    rewritten: set[str | None]
    figures: Mapping[str, Any] = field(default_factory=dict)

    def changes_nothing(self, table: Table) -> bool:
        """Return whether the merge is a no-op on an existing table."""
        return table.exists() and not (self.actions[_INSERT] or self.rewritten)

    def stage(self, table: Table, changes: DataFrame, keys: Sequence[str]) -> Snapshot:
        """Stage inserted and updated rows, plus the unchanged rows of rewritten partitions."""
        if self.changes_nothing(table):
            return replace(table.snapshot(), folders=())
        action = col("_action")
        output_df = changes.filter(action.isin(_INSERT, _UPDATE)).drop("_action")
        if self.rewritten:
            changed_keys = self.rows.filter(action.isin(_UPDATE, _DELETE)).select(*keys)
            stored_df = table.read(partitions=self.rewritten)
            unchanged_df = stored_df.join(changed_keys, list(keys), "left_anti")
            output_df = unchanged_df.unionByName(output_df, allowMissingColumns=True)
        return table.stage(output_df)

    def commit(
        self, table: Table, staged: Snapshot, commit: Mapping[str, Any]
    ) -> RowCounts:
        """Commit the staged folders as one version, replacing the rewritten partitions."""
        inserted, updated, deleted = (
            self.actions[name] for name in (_INSERT, _UPDATE, _DELETE)
        )
        details = {
            "rows_added": inserted,
            "rows_updated": updated,
            "rows_removed": deleted,
        }
        table.commit(
            staged,
            "MERGE",
            keep=lambda folder: folder.partition not in self.rewritten,
            details=details,
            **commit,
        )
        return RowCounts(inserted=inserted, updated=updated, deleted=deleted)


@contextmanager
def _plan_merge(
    changes: DataFrame, *figures: Column, needed: Column | bool = True
) -> Iterator[_MergePlan]:
    """Yield a merge plan with the rows matching ``needed`` materialized in scratch space.

    Action counts and the additional metrics in ``figures`` are computed over all changes.
    """
    action = col("_action")
    observation = Observation()
    # Wrap in a struct so that collect_set does not drop the null partition.
    affected = when(action.isin(_UPDATE, _DELETE), struct("_partition"))
    counts = (count_if(action == name).alias(name) for name in _ACTIONS)
    observed = changes.observe(
        observation, collect_set(affected).alias("touched"), *counts, *figures
    )
    with scratch_scope(changes.sparkSession):
        materialized_df = materialize(observed.filter(lit(needed)))
        metrics = observation.get
        rewritten = {partition for (partition,) in metrics.pop("touched")}
        action_counts = {name: metrics.pop(name) for name in _ACTIONS}
        yield _MergePlan(materialized_df, action_counts, rewritten, metrics)


def _with_merge_action(key_summary: DataFrame) -> DataFrame:
    """Add each key's ``_action`` (null if stale) and ``_needs_verdict`` (needs an override)."""
    sequence = col("_sequence")
    is_delete = isnotnull(DELETION)
    is_stored = isnotnull("_stored")
    # A row that ties with its tombstone is not stale: a run may have stopped between the tombstone
    # commit and the table commit.
    is_stale = (sequence < col("_stored")) | (sequence < col("_tombstone"))
    is_stale |= (sequence == col("_stored")) & ~is_delete
    action = (
        when(is_stale, lit(None))
        .when(is_delete & is_stored, _DELETE)
        .when(is_delete, _ABSENT)
        .when(is_stored, _UPDATE)
        .otherwise(_INSERT)
    )
    spans_partitions = col("_is_spread") | (col("_stored_place") != col("_place"))
    return key_summary.withColumns(
        {"_action": action, "_needs_verdict": is_stale | is_delete | spans_partitions}
    )


@dataclass(frozen=True)
class _BatchKeys:
    """The keys of a batch and a range predicate that covers them."""

    rows: DataFrame
    in_range: Column

    def candidates(self, table: Table, *columns: Column) -> DataFrame:
        """Return the keys and ``columns`` of stored rows that may match the batch.

        Sources issue keys in ascending order, so the range filter skips most older files. A small
        batch also filters the scan with a broadcast semi join to avoid shuffling the table's keys.
        """
        stored_df = (
            table.read().filter(self.in_range).select(*self.rows.columns, *columns)
        )
        if is_small(self.rows) and not is_small(stored_df):
            return stored_df.join(
                broadcast(self.rows.distinct()), self.rows.columns, "left_semi"
            )
        return stored_df


def _with_stored_state(
    key_summary: DataFrame, table: Table, batch: _BatchKeys, sequence: Column
) -> DataFrame:
    """Add the sequence and partition of each key's stored row."""
    if not table.exists():
        null_columns = {
            "_stored": _null_like("_sequence"),
            "_stored_place": _null_like("_place"),
        }
        return key_summary.withColumns(null_columns).select("*", partition_label(None))
    partition_columns = [
        partition_label(table.partition_by),
        place(table.partition_by).alias("_stored_place"),
    ]
    stored_df = batch.candidates(table, sequence.alias("_stored"), *partition_columns)
    return key_summary.join(stored_df, batch.rows.columns, "left")


def _with_tombstone(
    key_summary: DataFrame,
    tombstones: Table | None,
    batch: _BatchKeys,
    sequence: Column,
) -> DataFrame:
    """Add the sequence of each key's latest tombstone."""
    if tombstones is None or not tombstones.exists():
        return key_summary.withColumn("_tombstone", _null_like("_sequence"))
    keys = batch.rows.columns
    deletes = batch.candidates(tombstones, sequence.alias("_deleted"))
    latest_deletes = deletes.groupBy(keys).agg(F.max("_deleted").alias("_tombstone"))
    return key_summary.join(latest_deletes, keys, "left")


def _null_like(column: str) -> Column:
    return when(lit(False), col(column))
