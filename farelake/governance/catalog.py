"""Data catalog of a lake's tables and their sensitivity classifications."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from farelake.sources.lake import Lake
from farelake.sources.readers import records_to_dataframe
from farelake.sources.schemas import FINANCIAL, PII, PUBLIC, SOURCE_TABLES

# Tags propagate to downstream tables by column name, so derived columns need their own entries.
DERIVED_FINANCIAL_COLUMNS = (
    "revenue",
    "total_revenue",
    "daily_revenue",
    "zone_revenue",
    "revenue_per_day",
    "lifetime_value",
)

COLUMN_TAGS = {
    **{
        field.name: field.tag
        for table in SOURCE_TABLES.values()
        for field in table.fields
    },
    **dict.fromkeys(DERIVED_FINANCIAL_COLUMNS, FINANCIAL),
}

CATALOG_SCHEMA = """
    table_name string, version bigint, committed_at timestamp_ntz, row_count bigint,
    partitioned_by string, classification string"""


def catalog(lake: Lake, tags: Mapping[str, str] = COLUMN_TAGS) -> DataFrame:
    """Return one row per table, classified by its most sensitive column. Reads only metadata."""
    records = []
    for name, table in lake.tables_by_sql_name().items():
        version = table.version()
        table_tags = {tags.get(column) for column in version.snapshot.schema.names}
        records.append(
            {
                "table_name": name,
                "version": version.number,
                "committed_at": version.committed_at,
                "row_count": version.snapshot.row_count,
                "partitioned_by": version.snapshot.partition_by,
                "classification": next(
                    (tag for tag in (PII, FINANCIAL) if tag in table_tags), PUBLIC
                ),
            }
        )
    return records_to_dataframe(lake.spark, records, CATALOG_SCHEMA)
