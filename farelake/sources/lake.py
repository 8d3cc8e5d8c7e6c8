"""Data lake layout: a root directory for all tables, with one subdirectory per layer."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from farelake.session import tune_for_partitioned_tables
from farelake.sources.files import HadoopFileSystem
from farelake.sources.jdbc import Database
from farelake.sources.schemas import PII_COLUMNS
from farelake.sources.scratch import new_scratch_path
from farelake.sources.sql_names import CatalogView
from farelake.sources.table import Table

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
REJECTED = "rejected"
QUARANTINE = "quarantine"
CONTROL = "control"

LAYERS = (BRONZE, SILVER, GOLD, REJECTED, QUARANTINE, CONTROL)

# Glossary tags applied to every table registered in the catalog.
CATALOG_TAGS = {"owner_tag": "data-engineering", "refresh_tag": "daily"}


class Lake:
    """A data lake that stores tables at ``<root>/<layer>/<name>``.

    If ``control_database`` is set, audit logs are written to it. If ``catalog_schema`` is set,
    each Silver and Gold table gets a persistent view in that schema of the cluster's catalog.
    The schema name may contain a ``{layer}`` placeholder, as in ``rides_{layer}``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        control_database: Database | None = None,
        catalog_schema: str | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.control_database = control_database
        self.catalog_schema = catalog_schema
        tune_for_partitioned_tables(spark)

    @classmethod
    def scratch(cls, spark: SparkSession, catalog_schema: str | None = None) -> "Lake":
        """Create an empty lake in the cluster's shared scratch space."""
        return cls(
            spark, new_scratch_path(spark, "lake"), catalog_schema=catalog_schema
        )

    def table(
        self,
        layer: str,
        name: str,
        partition_by: str | None = None,
        required: Collection[str] = (),
    ) -> Table:
        """Return a handle to a table, which may not exist yet."""
        path = f"{self.root}/{layer}/{name}"
        return Table(self.spark, path, partition_by, required)

    def register(self, layer: str, table: Table) -> None:
        """Register a table for SQL in this session and, if configured, in the catalog schema."""
        if not table.is_registered():
            table.register()
        if self.catalog_schema:
            schema = self.catalog_schema.format(layer=layer)
            has_pii = not PII_COLUMNS.isdisjoint(table.snapshot().schema.names)
            tags = {**CATALOG_TAGS, "has_pii": str(has_pii).lower()}
            location = f"{self.root}/catalog/{schema}"
            table.name_in_catalog(CatalogView(schema, table.name, location, tags))

    def tables(self, layer: str) -> list[Table]:
        """List the tables in a layer that have a committed version."""
        names = HadoopFileSystem(self.spark, self.root).names(f"{self.root}/{layer}/*")
        return [table for name in names if (table := self.table(layer, name)).exists()]

    def tables_by_sql_name(self) -> dict[str, Table]:
        """Return all tables by SQL name. Layers that reuse names add a prefix: ``bronze_trips``."""
        return {
            (
                table.name
                if layer in (SILVER, GOLD, CONTROL)
                else f"{layer}_{table.name}"
            ): table
            for layer in LAYERS
            for table in self.tables(layer)
        }
