"""Silver table writes: full refresh, upsert, and date range overwrite."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import cache, partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when, zeroifnull

from farelake.functions.times import timestamp, utc_now
from farelake.monitoring.audit import run_job
from farelake.operators.joins import flag_keys
from farelake.operators.merge import RowCounts, upsert
from farelake.operators.placement import (
    DELETION,
    deduplicate_per_partition,
    summarize_keys,
    build_key_overrides,
    with_deletion,
)
from farelake.session import run_concurrently
from farelake.silver.entities import ENTITIES, Entity
from farelake.sources.lake import CONTROL, REJECTED, SILVER, Lake
from farelake.sources.readers import read_table
from farelake.sources.schemas import SOURCE_SYSTEM
from farelake.sources.scratch import materialize, release_materialized
from farelake.sources.table import Table

REJECT_REASON = "_reject_reason"
DELETED_AT_SOURCE = "deleted_at_source"

# Returns the Silver DataFrame for an entity name, such as "trips".
SilverReader = Callable[[str], DataFrame]


def make_cleansing_reader(spark: SparkSession, source_dir: str) -> SilverReader:
    """Return a reader that cleanses raw extracts on the fly. Column pruning still applies."""
    return _memoize_reader(
        lambda name: ENTITIES[name].cleanse(read_table(spark, source_dir, name))
    )


def stored(lake: Lake) -> SilverReader:
    """Return a reader for the lake's Silver tables, each pinned to its version at first read."""
    return _memoize_reader(
        lambda name: lake.table(SILVER, ENTITIES[name].table_name).read()
    )


def _memoize_reader(reader: SilverReader) -> SilverReader:
    """Wrap a reader in a thread-safe cache so that each table is opened only once."""
    cached_reader, lock = cache(reader), Lock()

    def read_once(name: str) -> DataFrame:
        with lock:
            return cached_reader(name)

    return read_once


class RowCountMismatchError(RuntimeError):
    """A refresh did not write exactly one row per accepted natural key. Nothing was committed."""


class SilverTable:
    """An entity's Silver table, along with its rejected raw rows and the ids deleted at source."""

    def __init__(self, lake: Lake, entity: Entity):
        self.lake = lake
        self.entity = entity
        self.table = lake.table(
            SILVER, entity.table_name, entity.partition_by, entity.keys
        )
        self.rejected = lake.table(REJECTED, entity.name)
        self.last_changes = lake.table(
            CONTROL, f"last_changes_of_{entity.name}", "id_range"
        )

    def refresh(
        self, raw_df: DataFrame, run_id: str, **commit_options: Any
    ) -> RowCounts:
        """Fully refresh the Silver table and its rejected rows from ``raw_df``.

        Full rows are deduplicated once. A separate pass, which shuffles little more than the
        natural keys, counts the rows per key and finds rejected keys. The two must reconcile.
        """
        return self._rebuild(
            raw_df,
            run_id,
            partial(self.rejected.overwrite, evolve=True),
            commit_options,
        )

    def upsert(
        self, raw_df: DataFrame, run_id: str, **commit_options: Any
    ) -> RowCounts:
        """Upsert a batch, with the same result as a full refresh from all batches so far.

        Rejected rows also act as tombstones, so a late-arriving older row cannot restore a
        deleted record.
        """
        if not self.table.exists():
            return self.refresh(raw_df, run_id, **commit_options)
        if self.entity.recoded_ids:
            # When an id changes its natural key, a superseded row can become the old key's latest.
            combined_df = self._latest_by_id().read().unionByName(raw_df)
            counts = self._rebuild(
                combined_df, run_id, self._append_rejected, commit_options
            )
            return replace(counts, processed=raw_df.count(), superseded=None)
        return upsert(
            self.table,
            self._tag(raw_df, run_id),
            self.entity.keys,
            self.entity.order_by,
            delete_when=isnotnull(REJECT_REASON),
            tombstones=self.rejected,
            to_table_rows=partial(self._stored_form, run_id=run_id),
            **commit_options,
        )

    def replace_all(self, df: DataFrame, run_id: str) -> None:
        """Overwrite the table with cleansed rows. Use ``refresh`` if upserts will follow."""
        self.table.overwrite(self.stamp(df, run_id), evolve=True)

    def replace_dates(
        self, df: DataFrame, start_date: date, end_date: date, run_id: str
    ) -> None:
        """Overwrite the partitions in an inclusive date range with cleansed rows."""
        _, grain = self.entity.period or (None, "day")
        if grain != "day":
            raise ValueError(
                f"{self.table.name} is stored by {grain}, so days cannot be replaced"
            )
        dates = [
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        ]
        self.table.replace_partitions(self.stamp(df, run_id), dates)

    def keep_rejected(self, raw_df: DataFrame, run_id: str) -> None:
        """Append the raw rows that cleansing rejects, skipping any that are already stored."""
        self._append_rejected(self._tag(self.entity.rejected(raw_df), run_id))

    def stamp(self, df: DataFrame, run_id: str) -> DataFrame:
        """Add lineage columns that identify each row's source, load and run."""
        return self.entity.with_partition(df).withColumns(
            {
                "_source_system": lit(SOURCE_SYSTEM),
                "_source_table": lit(self.entity.name),
                "_ingestion_run_id": lit(run_id),
                "_load_date": col("load_date").cast("string"),
                "_silver_processed_ts": timestamp(utc_now()),
                "_is_current": lit(True),
            }
        )

    def _rebuild(
        self,
        raw_df: DataFrame,
        run_id: str,
        write_rejected: Callable[[DataFrame], object],
        commit_options: Mapping[str, Any],
    ) -> RowCounts:
        entity = self.entity
        partition_by = self.table.partition_by
        tagged_df = entity.candidates(self._tag(raw_df, run_id))
        candidates_df = self._stored_form(
            with_deletion(tagged_df, isnotnull(REJECT_REASON)), run_id
        )
        (exception_keys_df, key_stats), processed_count = run_concurrently(
            self.lake.spark, lambda: self._tally_codes(candidates_df), raw_df.count
        )
        accepted_df = deduplicate_per_partition(
            candidates_df.drop(DELETION),
            build_key_overrides(
                exception_keys_df, candidates_df, partition_by, entity.keys
            ),
            partition_by,
            entity.keys,
            entity.order_by,
            processed_count,
            key_stats["most_per_key"],
        )
        staged = self.table.stage(accepted_df, evolve=True, keep_layout=True)
        candidate_count = tagged_df.count() if entity.recoded_ids else processed_count
        counts = RowCounts(
            processed_count,
            inserted=staged.row_count,
            rejected=key_stats["rejected"],
            superseded=(processed_count - candidate_count)
            + (key_stats["rows"] - key_stats["codes"]),
        )
        if counts.processed != counts.superseded + counts.rejected + counts.inserted:
            raise RowCountMismatchError(
                f"The rows of {self.table.name} do not add up: {counts}"
            )
        if entity.recoded_ids:
            self._latest_by_id().overwrite(entity.latest_per_id(raw_df))
        if entity.rejections:
            rejected_df = exception_keys_df.filter(isnotnull(DELETION)).select(
                f"{DELETION}.*"
            )
            write_rejected(rejected_df.hint("rebalance"))
        release_materialized(exception_keys_df)
        replaced_count = self.table.snapshot().row_count if self.table.exists() else 0
        details = {"rows_added": staged.row_count, "rows_removed": replaced_count}
        self.table.commit(staged, "WRITE", details=details, **commit_options)
        return counts

    def _tally_codes(
        self, candidates_df: DataFrame
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the keys that are rejected or duplicated across partitions, and summary counts."""
        entity, observation = self.entity, Observation()
        key_summary_df = summarize_keys(
            candidates_df, self.table.partition_by, entity.keys, entity.order_by
        )
        key_summary_df = key_summary_df.observe(
            observation,
            count("*").alias("codes"),
            count(DELETION).alias("rejected"),
            zeroifnull(F.sum("_rows")).alias("rows"),
            zeroifnull(F.max("_rows")).alias("most_per_key"),
        )
        return (
            materialize(key_summary_df.filter(col("_is_spread") | isnotnull(DELETION))),
            observation.get,
        )

    def _append_rejected(self, tagged_df: DataFrame) -> None:
        if self.rejected.exists():
            join_keys = [*self.entity.keys, *self.entity.order_by]
            tagged_df = tagged_df.join(
                self.rejected.read().select(join_keys), join_keys, "left_anti"
            )
        self.rejected.append(tagged_df.hint("rebalance"), evolve=True)

    def _tag(self, raw_df: DataFrame, run_id: str) -> DataFrame:
        """Add the run id and the reject reason that applies if the row survives deduplication."""
        df, reason = raw_df, self.entity.reject_reason()
        if self.last_changes.exists():
            deleted_df = self.last_changes.read().filter("is_deleted")
            df = flag_keys(
                raw_df, deleted_df.select(self.entity.source.id_column), "_is_deleted"
            )
            reason = coalesce(reason, when(col("_is_deleted"), DELETED_AT_SOURCE))
        run_id_col = lit(run_id).alias("_ingestion_run_id")
        return df.select(*raw_df.columns, reason.alias(REJECT_REASON), run_id_col)

    def _stored_form(self, tagged_df: DataFrame, run_id: str) -> DataFrame:
        raw_df = tagged_df.drop(REJECT_REASON, "_ingestion_run_id")
        return self.stamp(self.entity.repair(raw_df), run_id)

    def _latest_by_id(self) -> Table:
        return self.lake.table(CONTROL, f"latest_{self.entity.name}_by_id")


def load_silver(
    lake: Lake,
    bronze_dfs: Mapping[str, DataFrame],
    run_id: str,
    load_dates: Collection[date] | None = None,
    full_refresh: bool = False,
    entities: Mapping[str, Entity] = ENTITIES,
    marks: Mapping[str, Mapping[str, Any]] | None = None,
) -> dict[str, RowCounts]:
    """Cleanse raw tables into Silver, register them for SQL and audit each one.

    ``bronze_dfs`` maps entity names to raw DataFrames, optionally filtered by ``load_dates``.
    Rows are upserted, or overwrite the tables if ``full_refresh`` is set. Each entity's ``marks``
    are committed with its table. Returns row counts keyed by Silver table name.
    """

    def load_entity(name: str) -> RowCounts:
        target = SilverTable(lake, entities[name])
        raw_df = bronze_dfs[name].select(target.entity.source.columns)
        if load_dates is not None:
            raw_df = raw_df.filter(col("load_date").isin(*load_dates))
        write = target.refresh if full_refresh else target.upsert
        counts = write(raw_df, run_id, marks=(marks or {}).get(name))
        lake.register(SILVER, target.table)
        return counts

    tasks = {
        entities[name].table_name: partial(load_entity, name) for name in bronze_dfs
    }
    return run_job(lake, run_id, "cleanse", ("Bronze", "Silver"), tasks)
