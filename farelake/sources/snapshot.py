"""A set of immutable Parquet folders that are read as one table."""

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from farelake.operators.joins import union_all
from farelake.sources.files import write_parquet

# Strings that are empty, long or contain special characters do not round-trip as folder names.
# Such rows go to Spark's null partition, and the original value is stored in a separate column.
_PATH_SAFE_PATTERN = r"\A[A-Za-z0-9+-][A-Za-z0-9 _.-]{0,63}\z"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_TEXT = "_partition_text"

# Parquet v2 uses delta encoding for ids, codes and timestamps.
_PARQUET_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class PartitionFolder:
    """The output of a single write for one partition value.

    ``batch`` identifies the ingestion batch, and ``sorted_by`` lists the sort columns.
    """

    path: str
    partition: str | None
    rows: int
    batch: str | None = None
    sorted_by: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """A table's data folders and schema at a point in time."""

    schema: StructType
    partition_by: str | None
    folders: tuple[PartitionFolder, ...] = ()

    @property
    def row_count(self) -> int:
        return sum(folder.rows for folder in self.folders)

    @property
    def partitions(self) -> set[str | None]:
        return {folder.partition for folder in self.folders}

    def only(self, keep: Callable[[PartitionFolder], bool]) -> "Snapshot":
        """Return a snapshot with only the folders that match the ``keep`` predicate."""
        return replace(self, folders=tuple(filter(keep, self.folders)))

    def without(self, folders: Collection[PartitionFolder]) -> "Snapshot":
        """Return a snapshot that excludes the given folders."""
        excluded = set(folders)
        return self.only(lambda folder: folder not in excluded)

    def partitions_changed(self, other: "Snapshot") -> set[str | None]:
        """Return the partitions whose folders differ between this snapshot and ``other``."""
        return {folder.partition for folder in set(self.folders) ^ set(other.folders)}

    def read(self, spark: SparkSession, with_files: bool = False) -> DataFrame:
        """Read the snapshot as a DataFrame that supports partition pruning.

        ``with_files`` adds a ``_file`` column with the path of each row's source file.
        """
        columns = [f"`{name}`" for name in self.schema.names]
        if with_files:
            columns.append("_metadata.file_path AS _file")
        paths_by_root = defaultdict(list)
        for folder in self.folders:
            root = None if folder.partition is None else folder.path.rsplit("/", 2)[0]
            paths_by_root[root].append(folder.path)
        return union_all(
            self._scan(spark, root, paths).selectExpr(*columns)
            for root, paths in (paths_by_root or {None: []}).items()
        )

    def _scan(
        self, spark: SparkSession, root: str | None, paths: list[str]
    ) -> DataFrame:
        """Read ``paths``, using partition discovery if they share a base path ``root``."""
        if root is not None:
            return (
                spark.read.schema(self.schema).option("basePath", root).parquet(*paths)
            )
        if self.partition_by is None:
            return spark.read.schema(self.schema).parquet(*paths)
        text_field = StructField(
            PARTITION_TEXT, self.schema[self.partition_by].dataType
        )
        df = spark.read.schema(StructType([*self.schema, text_field])).parquet(*paths)
        return df.withColumn(self.partition_by, col(PARTITION_TEXT))


def partition_label(partition_by: str | None) -> Column:
    """Return a ``_partition`` column with the partition value if it is path-safe, else null."""
    value = (col(partition_by) if partition_by else lit(None)).cast("string")
    return when(value.rlike(_PATH_SAFE_PATTERN), value).alias("_partition")


def partition_labels(values: Collection[Any]) -> set[str | None]:
    """Convert partition values to their string labels, preserving ``None``."""
    return {None if value is None else str(value) for value in values}


def write_partition_folders(
    df: DataFrame, path: str, partition_by: str | None
) -> list[PartitionFolder]:
    """Write ``df`` to a new path and return the written folders with their row counts.

    Partitioned output is read back to count the rows in each partition.
    """
    if partition_by is None:
        observation = Observation()
        write_parquet(
            df.observe(observation, F.count("*").alias("rows")),
            path,
            **_get_writer_options(df),
        )
        count = observation.get["rows"]
        return [PartitionFolder(path, None, count)] if count else []

    if isinstance(df.schema[partition_by].dataType, StringType):
        raw_value = col(partition_by)
        label = partition_label(partition_by)
        df = df.withColumns({PARTITION_TEXT: raw_value, partition_by: label})
    write_parquet(df, path, partition_by, **_get_writer_options(df))

    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    counts_df = written_df.groupBy(partition_by).agg(F.count("*").alias("_rows"))
    return [
        PartitionFolder(
            f"{path}/{partition_by}={label or _NULL_PARTITION}", label, count
        )
        for label, count in counts_df.select(
            col(partition_by).cast("string"), "_rows"
        ).collect()
    ]


def _get_writer_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet writer options with dictionary encoding disabled for timestamp columns.

    Timestamps have high cardinality, so their dictionary would be built and then discarded.
    """
    timestamp_columns = (
        name for name, dtype in df.dtypes if dtype.startswith("timestamp")
    )
    return _PARQUET_WRITE_OPTIONS | {
        f"parquet.enable.dictionary#{name}": "false" for name in timestamp_columns
    }
