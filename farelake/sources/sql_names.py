"""Plain SQL views over a table's files, for sessions and tools that do not use this library."""

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField

from farelake.sources.snapshot import PARTITION_TEXT, Snapshot


@dataclass(frozen=True)
class CatalogView:
    """A view in the cluster's catalog. Its schema is created at ``location`` if it is missing."""

    schema: str
    view: str
    location: str
    tags: Mapping[str, str]

    def __str__(self) -> str:
        return f"{self.schema}.{quote_identifier(self.view)}"

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the view exists in the session's catalog."""
        return spark.catalog.tableExists(str(self))

    def point_at(self, spark: SparkSession, query: str) -> None:
        """Create the view or atomically replace its query, and set its tags as table properties."""
        if self.exists(spark):
            spark.sql(f"ALTER VIEW {self} AS {query}")
            spark.sql(
                f"ALTER VIEW {self} SET TBLPROPERTIES ({_format_properties(self.tags)})"
            )
        else:
            location = quote_literal(self.location)
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {location}")
            spark.sql(
                f"CREATE VIEW {self} TBLPROPERTIES ({_format_properties(self.tags)}) AS {query}"
            )


def build_snapshot_query(snapshot: Snapshot, merge_schema: bool) -> str:
    """Build a SQL query that returns exactly the snapshot's rows and supports partition pruning.

    Set ``merge_schema`` if columns were added over time, so that the files' schemas differ.
    """

    def build_select(get_field_expr) -> str:
        columns = (
            f"CAST({get_field_expr(f)} AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
            for f in snapshot.schema
        )
        return f"SELECT {', '.join(columns)}"

    def build_scan(root: str, folders: list[str]) -> str:
        options = _format_properties(
            {"basePath": root, "mergeSchema": str(merge_schema)}
        )
        path_glob = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root) + "/{" + ",".join(folders) + "}"
        )
        return f"{build_select(get_physical_column)} FROM parquet.{quote_identifier(path_glob)} WITH ({options})"

    def get_physical_column(field: StructField) -> str:
        is_string_partition = (
            field.name == snapshot.partition_by and field.dataType == StringType()
        )
        return quote_identifier(PARTITION_TEXT if is_string_partition else field.name)

    folders_by_root = defaultdict(list)
    for folder in snapshot.folders:
        root = folder.path.rsplit("/", 2 if snapshot.partition_by else 1)[0]
        folders_by_root[root].append(folder.path.removeprefix(f"{root}/"))
    scans = [build_scan(root, folders) for root, folders in folders_by_root.items()]
    return (
        " UNION ALL ".join(scans) or f"{build_select(lambda field: 'NULL')} WHERE false"
    )


def quote_identifier(name: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in properties.items()
    )
