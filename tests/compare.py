"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.sources.schemas import SCHEMAS


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the extracts in ``source_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def values(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    if columns:
        data = data.select(list(columns))
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values in ascending order."""
    return [value for (value,) in values(df, name)]


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match in any order, allowing for floating-point error."""
    assert sorted(actual.columns) == sorted(expected.schema.names)
    actual_rows = values(actual)
    expected_rows = values(expected, *actual.columns)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]
