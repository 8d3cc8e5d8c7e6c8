"""Schema drift handling for raw file sets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from farelake.functions.times import utc_now
from farelake.monitoring.audit import AuditLog, audit_id, audit_log
from farelake.sources.evolution import (
    SchemaMismatchError,
    with_required_columns,
    reconcile_schema,
)
from farelake.sources.lake import Lake
from farelake.sources.readers import records_to_dataframe
from farelake.sources.schemas import SourceTable

REJECTION_SCHEMA = """
    audit_id bigint, run_id string, source_table string, file_set string, path string,
    column_name string, difference string, refused_at timestamp_ntz"""


def refused_file_sets(lake: Lake) -> AuditLog:
    """Return the audit log of rejected file sets, with one entry per mismatched column."""
    return audit_log(lake, "refused_file_sets", REJECTION_SCHEMA)


def read_file_sets(
    lake: Lake, table: SourceTable, file_sets: Mapping[str, str], run_id: str
) -> DataFrame:
    """Read named Parquet directories, union them by column name and add a ``file_set`` column.

    Missing optional columns are filled with nulls and new columns evolve the schema. A file set
    that lacks a required column or changes a type is logged and skipped; the rest are returned.
    """
    schema = with_required_columns(
        StructType.fromDDL(table.ddl), table.required_columns
    )
    accepted_df = records_to_dataframe(lake.spark, [], f"file_set string, {table.ddl}")
    rejections = []
    for name, path in file_sets.items():
        df = lake.spark.read.option("mergeSchema", "true").parquet(path)
        try:
            schema = reconcile_schema(schema, df.schema, evolve=True)
        except SchemaMismatchError as error:
            rejections += [
                {
                    "audit_id": audit_id(run_id, path, column),
                    "run_id": run_id,
                    "source_table": table.name,
                    "file_set": name,
                    "path": path,
                    "column_name": column,
                    "difference": mismatch_type,
                    "refused_at": utc_now(),
                }
                for column, mismatch_type in error.differences
            ]
        else:
            labelled_df = df.withColumn("file_set", lit(name))
            accepted_df = accepted_df.unionByName(labelled_df, allowMissingColumns=True)
    refused_file_sets(lake).record_once(rejections)
    return accepted_df
