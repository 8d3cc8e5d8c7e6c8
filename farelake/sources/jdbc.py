"""JDBC access to a relational database used as the source system or the audit log store."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from farelake.sources.readers import records_to_dataframe
from farelake.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Database:
    """A JDBC database, read over ``connections`` parallel connections per table.

    ``quote`` is the database's identifier quote character, used for column names.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    quote: str = '"'
    connections: int = 4

    @property
    def properties(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Filters are pushed down to the database.

        The read is partitioned by id modulo the connection count, which also avoids skew when
        only recent rows are selected. ``{fn ...}`` is JDBC's portable function escape syntax.
        """
        quoted_key = self._quoted(StructType.fromDDL(SCHEMAS[table]).names[0])
        bucket_expr = f"{{fn ABS({{fn MOD({quoted_key}, {self.connections:d})}})}}"
        predicates = [f"{bucket_expr} = {bucket}" for bucket in range(self.connections)]
        predicates[0] += f" OR {quoted_key} IS NULL"
        return self.select(table, SCHEMAS[table], predicates)

    def discover(self, table: str) -> DataFrame:
        """Read any table over a single connection, using the schema the database reports."""
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def key_range(self, table: str, key: str) -> tuple[int, int | None, int | None]:
        """Return a table's row count and its min and max ``key``, computed in the database."""
        quoted_key = self._quoted(key)
        aliases = ("row_count", "low", "high")
        aggregates = zip(
            ("COUNT(*)", f"MIN({quoted_key})", f"MAX({quoted_key})"),
            map(self._quoted, aliases),
        )
        query = (
            f"(SELECT {', '.join(map(' AS '.join, aggregates))} FROM {table}) key_range"
        )
        return tuple(
            self.select(
                query, ", ".join(f"{alias} bigint" for alias in aliases)
            ).first()
        )

    def read_ranges(self, table: str, key: str, boundaries: Sequence[int]) -> DataFrame:
        """Read with one connection per key range. Outer ranges are unbounded to cover all rows."""
        if not boundaries:
            return self.read(table)
        quoted_key = self._quoted(key)
        predicates = [
            f"{quoted_key} < {boundaries[0]:d} OR {quoted_key} IS NULL",
            *(
                f"{quoted_key} >= {low:d} AND {quoted_key} < {high:d}"
                for low, high in pairwise(boundaries)
            ),
            f"{quoted_key} >= {boundaries[-1]:d}",
        ]
        return self.select(table, SCHEMAS[table], predicates)

    def select(
        self, table: str, schema: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read the columns in ``schema`` from a table and cast them to the schema's types."""
        reader = self.spark.read
        df = reader.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )
        fields = StructType.fromDDL(schema)
        return df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in fields))

    def table(self, name: str, schema: str) -> "DatabaseTable":
        """Open a table for appending, creating it if it does not exist."""
        empty_df = records_to_dataframe(self.spark, [], schema)
        empty_df.write.jdbc(self.url, name, mode="ignore", properties=self.properties)
        return DatabaseTable(self, name, schema)

    def _quoted(self, column: str) -> str:
        return f"{self.quote}{column}{self.quote}"


@dataclass(frozen=True)
class DatabaseTable:
    """An existing database table with the same read and append interface as a lake table."""

    database: Database
    name: str
    schema: str

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    def exists(self) -> bool:
        return True

    def read(self) -> DataFrame:
        return self.database.select(self.name, self.schema)

    def append(self, df: DataFrame) -> None:
        database = self.database
        df.write.jdbc(
            database.url, self.name, mode="append", properties=database.properties
        )
