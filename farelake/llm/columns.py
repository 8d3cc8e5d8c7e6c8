"""Shared column expressions and helpers for adding result columns to an input DataFrame."""

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    isnotnull,
    lit,
    regexp_extract,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from farelake.operators.joins import lookup_join


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. Spark would otherwise recompute it inside every lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dictionaries as a single constant in the query plan."""
    return from_json(lit(json.dumps(value)), data_type)


def numbers(first: Column | int, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive; empty if ``last < first``."""
    first = lit(first)
    return when(first <= last, sequence(first, last)).otherwise(
        array().cast("array<int>")
    )


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if there is no ``://``.
    """
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    # Nullable fields keep their type in Parquet. A join with stored keys then needs no cast,
    # which would stop Spark from reusing the existing partitioning on this key.
    text_hash = when(isnotnull(text_column), xxhash64(text_column))
    return struct(col(id_column).alias("id"), text_hash.alias("text_hash"))


def add_result_columns(df: DataFrame, *result_columns: Column) -> DataFrame:
    """Append result columns, replacing any existing columns with the same names."""
    return _unpack(df.select(struct("*").alias("row"), *result_columns))


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``df`` with ``results``, whose first column is the join key.

    Result columns are null for unmatched rows and replace any input columns with the same names.
    """
    key_column = results.columns[0]
    keyed = df.select(struct("*").alias("row"), key.alias(key_column))
    return _unpack(lookup_join(keyed, results, [key_column]).drop(key_column))


def _unpack(packed: DataFrame) -> DataFrame:
    added = [name for name in packed.columns if name != "row"]
    replaced = {name.lower() for name in added}
    retained = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return packed.select(*(col("row")[name].alias(name) for name in retained), *added)
