"""Table maintenance: small-file compaction, clustering for data skipping, and version expiry."""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    pmod,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import StringType

from farelake.functions.times import utc_now
from farelake.operators.diff import fingerprint
from farelake.operators.layout import z_order
from farelake.operators.placement import ROWS_PER_TASK
from farelake.session import parallel_map
from farelake.sources.lake import Lake
from farelake.sources.snapshot import PartitionFolder, Snapshot, partition_label
from farelake.sources.table import Table, Version
from farelake.versioning.history import get_version_as_of

TARGET_FILE_BYTES = 128 * 1024 * 1024
RETENTION = timedelta(hours=168)

# Columns to sort by within each partition during nightly maintenance, keyed by table.
NIGHTLY_CLUSTERING = {"silver_trips": ("driver_id",)}


class RewriteMismatchError(RuntimeError):
    """Raised when a layout-only rewrite changes the data. Nothing is committed."""


class _CompactionGroup(NamedTuple):
    """The folders of one partition and batch, with their current and target file counts."""

    partition: str | None
    batch: str | None
    folders: list[PartitionFolder]
    files: int
    needed: int


def compact(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    order_by: Sequence[str] = (),
    settled_before: datetime | None = None,
    **commit_kwargs: Any,
) -> Version:
    """Compact fragmented partitions into fewer, larger files and commit a new version.

    A partition is rewritten if its file count can be at least halved, or if it is not yet sorted by
    ``order_by``, in which case its files get non-overlapping ranges. Labelled batches are compacted
    separately, so that a retry can still replace them. Only batches that were ingested and followed
    by another batch before ``settled_before`` lose their label and are merged.
    """
    commit_kwargs.setdefault("number", table.next_number())
    snapshot = table.snapshot()
    sort_order = ",".join(order_by) or None
    rewrite_plan = defaultdict(list)
    for group in _plan_compaction_groups(
        table, _get_closed_batches(table, settled_before), target_file_bytes
    ):
        is_unsorted = sort_order and any(
            folder.sorted_by != sort_order for folder in group.folders
        )
        if is_unsorted or 2 * group.needed <= group.files:
            rewrite_plan[group.batch, group.needed > 1].append(group)

    def rewrite_groups(groups: list[_CompactionGroup]) -> tuple[PartitionFolder, ...]:
        input_snapshot = replace(
            snapshot, folders=tuple(f for group in groups for f in group.folders)
        )
        batch = groups[0].batch
        target_file_count = groups[0].needed
        if len(groups) == 1 and not sort_order:
            # These files can be merged in any combination, so coalesce to avoid a shuffle.
            df = input_snapshot.read(table.spark).coalesce(target_file_count)
        elif target_file_count == 1:
            df = _repartition_small_partitions(table, input_snapshot)
        elif sort_order:
            df = _repartition_by_range(table, input_snapshot, groups, order_by)
        else:
            df = _repartition_by_input_file(table, input_snapshot, groups)
        if sort_order:
            df = df.sortWithinPartitions(
                *filter(None, [snapshot.partition_by]), *order_by
            )
        return table.stage(df, batch, keep_layout=True).folders

    staged = parallel_map(table.spark, rewrite_groups, rewrite_plan.values())
    old_folders = [
        folder
        for groups in rewrite_plan.values()
        for group in groups
        for folder in group.folders
    ]
    new_folders = [
        replace(folder, sorted_by=sort_order)
        for folders in staged
        for folder in folders
    ]
    return _verify_and_replace_folders(
        table, old_folders, new_folders, "COMPACT", commit_kwargs
    )


def cluster(
    table: Table, columns: Sequence[str], files: int, **commit_kwargs: Any
) -> Version:
    """Commit a Z-ordered version in which each file covers a narrow range of each given column.

    Writes at most ``files`` files, plus one per partition if the table is partitioned.
    """
    commit_kwargs.setdefault("number", table.next_number())
    snapshot = table.snapshot()
    partition_columns = [snapshot.partition_by] if snapshot.partition_by else []
    staged = table.stage(
        z_order(table.read(), columns, files, partition_columns), keep_layout=True
    )
    return _verify_and_replace_folders(
        table, snapshot.folders, staged.folders, "CLUSTER", commit_kwargs
    )


def expire_versions(
    table: Table, retention: timedelta = RETENTION, now: datetime | None = None
) -> list[str]:
    """Expire versions that were not current at any time during the retention period.

    Returns the folders that are no longer needed but were not deleted (see ``Table.expire``).
    """
    oldest_retained = get_version_as_of(table, (now or utc_now()) - retention)
    return table.expire(through=oldest_retained - 1) if oldest_retained else []


def maintain(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta = RETENTION,
    now: datetime | None = None,
    order_by: Sequence[str] = (),
) -> list[str]:
    """Run nightly compaction, then version expiry. Returns the result of ``expire_versions``."""
    retention_cutoff = (now or utc_now()) - retention
    compact(table, target_file_bytes, order_by, retention_cutoff, committed_at=now)
    return expire_versions(table, retention, now)


def maintain_lake(
    lake: Lake,
    target_file_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta = RETENTION,
    clustering: Mapping[str, Sequence[str]] = NIGHTLY_CLUSTERING,
) -> list[str]:
    """Run maintenance on every table, sorting those in ``clustering`` by the given columns."""
    tables = lake.tables_by_sql_name()

    def maintain_table(name: str) -> list[str]:
        return maintain(
            tables[name], target_file_bytes, retention, None, clustering.get(name, ())
        )

    # Start the largest tables first, so that smaller ones can use the remaining idle cores.
    names_by_size = sorted(tables, key=lambda name: -tables[name].snapshot().row_count)
    unused_paths = dict(
        zip(names_by_size, parallel_map(lake.spark, maintain_table, names_by_size))
    )
    return [path for name in tables for path in unused_paths[name]]


def _get_closed_batches(table: Table, cutoff: datetime | None) -> set[str | None]:
    number = get_version_as_of(table, cutoff) if cutoff else None
    if number is None:
        return set()
    # Compaction reorders folders, so find the latest batch in the last version that changed data.
    folders = table.version(table.last_row_change(number)).snapshot.folders
    return {folder.batch for folder in folders if folder.batch != folders[-1].batch}


def _plan_compaction_groups(
    table: Table, closed_batches: set[str | None], target_file_bytes: int
) -> list[_CompactionGroup]:
    """Group folders by partition and open batch, sizing each group from a file listing alone."""
    folders_by_key = defaultdict(list)
    for folder in table.snapshot().folders:
        folders_by_key[
            folder.partition, None if folder.batch in closed_batches else folder.batch
        ].append(folder)
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load(
        [folder.path for folders in folders_by_key.values() for folder in folders]
    )
    files_by_folder = files_df.groupBy(regexp_replace("path", "/[^/]*$", ""))
    folder_stats = {
        path: stats
        for path, *stats in files_by_folder.agg(count("*"), F.sum("length")).collect()
    }
    groups = []
    for key, folders in folders_by_key.items():
        file_count, total_bytes = map(
            sum, zip(*(folder_stats[folder.path] for folder in folders))
        )
        groups.append(
            _CompactionGroup(
                *key,
                folders,
                file_count,
                min(file_count, math.ceil(total_bytes / target_file_bytes)),
            )
        )
    return groups


def _repartition_small_partitions(table: Table, snapshot: Snapshot) -> DataFrame:
    """Distribute partitions that each fit in one file, so that a task can write several of them."""
    partition_by = snapshot.partition_by
    parallelism = table.spark.sparkContext.defaultParallelism
    is_non_string_partition = partition_by and not isinstance(
        snapshot.schema[partition_by].dataType, StringType
    )
    task_count = min(
        len(snapshot.partitions),
        max(2 * parallelism, math.ceil(snapshot.row_count / ROWS_PER_TASK)),
    )
    partition_key = (
        col(partition_by) if is_non_string_partition else partition_label(partition_by)
    )
    return snapshot.read(table.spark).repartition(task_count, partition_key)


def _repartition_by_input_file(
    table: Table, snapshot: Snapshot, groups: list[_CompactionGroup]
) -> DataFrame:
    """Repartition into one task per output file, assigning whole input files to avoid key skew."""
    label = coalesce(partition_label(snapshot.partition_by), lit(""))
    labels = [group.partition or "" for group in groups]
    target_file_counts = [group.needed for group in groups]
    *task_offsets, task_count = accumulate(target_file_counts, initial=0)

    def lookup_by_partition(values: list[int]) -> Column:
        lookup_json = json.dumps(dict(zip(labels, values)))
        return from_json(lit(lookup_json), "map<string, int>")[label]

    task_id = lookup_by_partition(task_offsets) + pmod(
        F.hash("_file"), lookup_by_partition(target_file_counts)
    )
    df = (
        snapshot.read(table.spark, with_files=True)
        .withColumn("_task", task_id)
        .drop("_file")
    )
    return df.repartitionById(task_count, col("_task")).drop("_task")


def _repartition_by_range(
    table: Table,
    snapshot: Snapshot,
    groups: list[_CompactionGroup],
    order_by: Sequence[str],
) -> DataFrame:
    """Range-partition the rows. A range spanning two table partitions is written as two files."""
    df = snapshot.read(table.spark)
    task_count = sum(group.needed - 1 for group in groups) + 1
    sort_keys = [
        *filter(None, [snapshot.partition_by]),
        *order_by,
        xxhash64(*df.columns),
    ]
    return df.repartitionByRange(task_count, *sort_keys)


def _verify_and_replace_folders(
    table: Table,
    old_folders: Sequence[PartitionFolder],
    new_folders: Sequence[PartitionFolder],
    operation: str,
    commit_kwargs: dict,
) -> Version:
    """Verify that the old and new folders contain the same rows, then commit the replacement."""
    snapshots = [
        replace(table.snapshot(), folders=tuple(folders))
        for folders in (old_folders, new_folders)
    ]
    if old_folders:
        old_fingerprint, new_fingerprint = parallel_map(
            table.spark, lambda s: fingerprint(s.read(table.spark)), snapshots
        )
        if old_fingerprint != new_fingerprint:
            raise RewriteMismatchError(
                f"{operation} of {table.name} turned {old_fingerprint} into {new_fingerprint}"
            )
    replaced = set(old_folders)
    return table.commit(
        snapshots[1],
        operation,
        keep=lambda folder: folder not in replaced,
        **commit_kwargs,
    )
