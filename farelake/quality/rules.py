"""Data quality rules, defined as row-level predicates so they can be evaluated in a single pass."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from farelake.functions.text import upper_case
from farelake.functions.times import timestamp
from farelake.operators.dedup import find_duplicate_keys
from farelake.operators.joins import flag_keys, flag_orphans

WARNING, CRITICAL = "Warning", "Critical"


@dataclass(frozen=True, eq=False)
class Rule:
    """A data quality rule. A row fails when ``fails`` is true and passes when it is false or null.

    ``observed`` is the failing value shown to data stewards. A rule that needs other rows or
    tables defines a ``prepare`` step, which may add columns but must not drop or duplicate rows.
    """

    name: str
    category: str
    severity: str
    fails: Column
    observed: Column | None = None
    column: str | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None


def null_check(column: str) -> Rule:
    """Require the column to be non-null. Empty strings pass."""
    return Rule(f"NullCheck_{column}", "Null", CRITICAL, isnull(column), column=column)


def range_check(
    column: str, minimum: float | None = None, maximum: float | None = None
) -> Rule:
    """Require the value to be within the inclusive bounds. Either bound may be omitted."""
    value = col(column)
    is_out_of_range = (value < lit(minimum)) | (value > lit(maximum))
    return Rule(
        f"RangeCheck_{column}", "Range", WARNING, is_out_of_range, value, column
    )


def date_validity_check(column: str, earliest: datetime, latest: datetime) -> Rule:
    """Require a timestamp between ``earliest`` (business start) and ``latest`` (now), inclusive."""
    value = col(column)
    is_out_of_range = ~value.between(timestamp(earliest), timestamp(latest))
    return Rule(
        f"DateValidityCheck_{column}",
        "Format",
        CRITICAL,
        is_out_of_range,
        value,
        column,
    )


def length_check(column: str, max_length: int) -> Rule:
    """Require the untrimmed string to have at most ``max_length`` characters."""
    length = F.length(column)
    return Rule(
        f"LengthCheck_{column}", "Format", WARNING, length > max_length, length, column
    )


def accepted_values_check(column: str, accepted_values: Collection[str]) -> Rule:
    """Require the trimmed, upper-cased string to be one of ``accepted_values``."""
    value = upper_case(column)
    is_invalid = ~value.isin(*accepted_values)
    return Rule(
        f"AcceptedValuesCheck_{column}", "Format", WARNING, is_invalid, value, column
    )


def referential_check(
    column: str, parent_keys_df: DataFrame, allow_null: bool = False
) -> Rule:
    """Require the foreign key to exist in the single-column ``parent_keys_df``."""
    orphan_flag = f"_orphan_{column}"
    return Rule(
        f"ReferentialCheck_{column}",
        "Referential",
        CRITICAL,
        fails=col(orphan_flag) if allow_null else col(orphan_flag) | isnull(column),
        observed=col(column),
        column=column,
        prepare=lambda df: flag_orphans(df, column, parent_keys_df, orphan_flag),
    )


def failing_keys_check(
    name: str,
    category: str,
    severity: str,
    find_failing_keys: Callable[[DataFrame], DataFrame],
    column: str | None = None,
) -> Rule:
    """Build a rule from a DataFrame function that returns the distinct keys of failing rows."""
    failure_flag = f"_fails_{name}"
    observed = col(column) if column else None
    return Rule(
        name,
        category,
        severity,
        col(failure_flag),
        observed,
        column,
        prepare=lambda df: flag_keys(df, find_failing_keys(df), failure_flag),
    )


def duplicate_check(*columns: str, within: Sequence[str] = ()) -> Rule:
    """Require ``columns`` to form a unique key in each group defined by ``within``.

    All duplicates fail, including the first occurrence. Rows with null keys pass.
    """
    return failing_keys_check(
        f"DuplicateCheck_{'_'.join(columns)}",
        "Duplicate",
        WARNING,
        lambda df: find_duplicate_keys(df, [*columns, *within]),
        column=columns[0],
    )
