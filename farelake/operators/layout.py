"""Data layout utilities that let filters on any of several columns skip most files."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

# Extra bits per column beyond what the partition count requires, for precise partition boundaries.
SPARE_BITS = 4
MAX_COLUMNS = 6

# A write needs no shuffle if it averages at most this many files per partition, or at least this
# many rows per file.
FILES_PER_PARTITION = 1.5
ROWS_PER_FILE = 100_000


def is_grouped_by(df: DataFrame, column: str) -> bool:
    """Return whether an unshuffled write partitioned by ``column`` yields few or large files.

    Scans the column once. The result only affects the file count, never which rows are written.
    """
    by_task = df.select(spark_partition_id().alias("_task"), column)
    file_sizes = by_task.groupBy("_task", column).agg(count("*").alias("_rows"))
    metrics = [count("*"), count_distinct(struct(column)), zeroifnull(F.sum("_rows"))]
    num_files, num_partitions, num_rows = file_sizes.agg(*metrics).first()
    return num_files <= max(
        FILES_PER_PARTITION * num_partitions, num_rows / ROWS_PER_FILE
    )


def z_order(
    df: DataFrame,
    columns: Sequence[str],
    num_partitions: int,
    sort_prefix: Sequence[str] = (),
) -> DataFrame:
    """Z-order rows by numeric, date or timestamp columns into equal-sized partitions.

    Z-values use quantile buckets instead of raw values, so outliers and skew do not distort the
    curve. A hash splits rows with equal Z-values. ``sort_prefix`` columns sort before the Z-value.
    """
    if not 1 <= len(columns) <= MAX_COLUMNS:
        raise ValueError(f"Cluster by 1 to {MAX_COLUMNS} columns, not {len(columns)}")
    bits = math.ceil(math.log2(num_partitions) / len(columns)) + SPARE_BITS
    sort_columns = [*sort_prefix, "_z"]
    return (
        _with_z_order(df, columns, bits)
        .repartitionByRange(num_partitions, *sort_columns, xxhash64(*df.columns))
        .sortWithinPartitions(*sort_columns)
        .drop("_z")
    )


def _with_z_order(df: DataFrame, columns: Sequence[str], bits: int) -> DataFrame:
    """Add ``_z``, which interleaves the bits of each column's bucket index."""
    values = {
        f"_value{axis}": _to_sortable_double(df, name)
        for axis, name in enumerate(columns)
    }
    numeric_df = df.withColumns(values).fillna(-math.inf, list(values))
    num_buckets = 2**bits
    probs = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = numeric_df.approxQuantile(
        list(values), probs, relativeError=0.25 / num_buckets
    )
    splits = [sorted({-math.inf, 0.0, *bounds, math.inf}) for bounds in quantiles]
    bucket_columns = [f"_bucket{axis}" for axis in range(len(columns))]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(values), outputCols=bucket_columns
    )
    # Rescale low-cardinality columns so that every column has equal weight.
    scaled_buckets = {
        bucket: (col(bucket) * num_buckets / (len(bounds) - 1)).cast("bigint")
        for bucket, bounds in zip(bucket_columns, splits)
    }
    interleaved = " | ".join(
        f"shiftleft(shiftright({bucket}, {bit}) & 1, {bit * len(bucket_columns) + axis})"
        for bit in range(bits)
        for axis, bucket in enumerate(bucket_columns)
    )
    bucketed_df = bucketizer.transform(numeric_df).withColumns(scaled_buckets)
    return bucketed_df.select(*df.columns, expr(interleaved).alias("_z"))


def _to_sortable_double(df: DataFrame, column: str) -> Column:
    """Cast a column to double, preserving its sort order."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, NumericType):
        return col(column).cast("double")
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return col(column).cast("timestamp").cast("double")
    raise TypeError(f"Cannot cluster by {column}, which is {data_type.simpleString()}")
