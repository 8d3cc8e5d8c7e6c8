"""Readers that load source tables with their declared schemas."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from farelake.sources.schemas import SCHEMAS


class Source(Protocol):
    """Interface for reading tables from a source system."""

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""

    def discover(self, table: str) -> DataFrame:
        """Read any table, using the schema the source reports."""

    def key_range(self, table: str, key: str) -> tuple[int, int | None, int | None]:
        """Return a table's row count and its min and max ``key``."""

    def read_ranges(self, table: str, key: str, boundaries: Sequence[int]) -> DataFrame:
        """Read a whole table in parallel. Each boundary is the lower bound of a ``key`` range."""


@dataclass(frozen=True)
class FolderSource:
    """A source that reads each table from the Parquet path ``<folder>/<table>.parquet``.

    If set, ``offered`` is an allowlist of the tables that can be discovered.
    """

    spark: SparkSession
    folder: str
    offered: Collection[str] | None = None

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table)

    def discover(self, table: str) -> DataFrame:
        if self.offered is not None and table not in self.offered:
            raise LookupError(f"The source has no table {table!r}")
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    def key_range(self, table: str, key: str) -> tuple[int, int | None, int | None]:
        return tuple(self.read(table).agg(count("*"), F.min(key), F.max(key)).first())

    def read_ranges(self, table: str, key: str, boundaries: Sequence[int]) -> DataFrame:
        """Read all ranges in a single scan, since Spark already parallelizes file reads."""
        return self.read(table)


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema from a directory of Parquet extracts."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source_dir}/{table}.parquet")


def split_by_load_date(raw_df: DataFrame, *cutoffs: date) -> list[DataFrame]:
    """Split by load date into one batch per ascending, inclusive cutoff, plus the remainder."""
    batches, remaining_df = [], raw_df
    for cutoff in cutoffs:
        batches.append(remaining_df.filter(col("load_date") <= cutoff))
        remaining_df = raw_df.filter(col("load_date") > cutoff)
    return [*batches, remaining_df]


def records_to_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small set of control records. Missing keys become null.

    Arrow sends the records directly to the JVM, so executors do not need a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not records:
        return spark.createDataFrame([], struct).limit(0)
    columns = {name: [record.get(name) for record in records] for name in struct.names}
    return spark.createDataFrame(pa.table(columns), struct).coalesce(1)
