"""Incremental refresh of aggregate tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farelake.sources.lake import GOLD, Lake
from farelake.sources.snapshot import Snapshot
from farelake.sources.table import Table

_SOURCE_VERSION = "source_version"


@dataclass(frozen=True)
class TableChange:
    """A table's last consumed snapshot, if still readable, and its snapshot at ``version``."""

    before: Snapshot | None
    after: Snapshot
    version: int

    @property
    def partitions(self) -> set[str | None]:
        """The partitions whose folders differ between the two snapshots."""
        return self.after.partitions_changed(self.before)

    @property
    def is_total(self) -> bool:
        """Whether a full refresh is needed: no previous snapshot, or every partition changed."""
        if self.before is None:
            return True
        return bool(self.partitions) and self.partitions >= self.after.partitions

    def changed_parts(self) -> list[Snapshot]:
        """Return the before and after snapshots, filtered to the changed partitions."""
        changed = self.partitions
        return [
            snapshot.only(lambda f: f.partition in changed)
            for snapshot in (self.before, self.after)
        ]


def get_pending_change(source: Table, consumer: Table) -> TableChange:
    """Return the change since the version that ``consumer`` checkpointed under ``source.name``."""
    current = source.version()
    checkpoint = consumer.mark(source.name)
    before = None if checkpoint is None else source.rearranged(checkpoint)
    is_readable = before is not None and not source.is_expired(before.number)
    return TableChange(
        before.snapshot if is_readable else None, current.snapshot, current.number
    )


@dataclass(frozen=True)
class MaintainedAggregate:
    """A Gold table of SQL ``measures`` grouped by ``keys`` over source rows matching ``where``.

    The keys must determine the source's partition, as a date determines its month.
    """

    name: str
    keys: Sequence[str]
    measures: Mapping[str, str]
    where: str = "true"

    def compute(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Aggregate the source rows by the keys and, if given, the partition column."""
        extra_keys = (
            [] if partition_by is None or partition_by in self.keys else [partition_by]
        )
        measures = (expr(sql).alias(name) for name, sql in self.measures.items())
        return df.filter(self.where).groupBy(*self.keys, *extra_keys).agg(*measures)

    def refresh(self, lake: Lake, source: Table) -> None:
        """Incrementally refresh the aggregate to the source's current version.

        Only partitions whose files changed since the last refresh are read. Their aggregates are
        recomputed and overwritten, which upserts changed groups and deletes empty ones. The source
        version is committed atomically with the result, so an interrupted or retried refresh
        applies each change exactly once.
        """
        current = source.version()
        partition_by = current.snapshot.partition_by
        target = lake.table(GOLD, self.name, partition_by)
        checkpoint = target.mark(_SOURCE_VERSION)
        marks = {_SOURCE_VERSION: current.number}
        if checkpoint is None:
            target.overwrite(
                self.compute(source.read(current.number), partition_by), marks=marks
            )
        elif checkpoint != current.number:
            partitions = current.snapshot.partitions_changed(
                source.rearranged(checkpoint).snapshot
            )
            aggregated_df = self.compute(
                source.read(current.number, partitions), partition_by
            )
            target.replace_partitions(aggregated_df, partitions, marks=marks)

    def read(self, lake: Lake, version: int | None = None) -> DataFrame:
        """Read the key and measure columns from the Gold table."""
        return (
            lake.table(GOLD, self.name).read(version).select(*self.keys, *self.measures)
        )
