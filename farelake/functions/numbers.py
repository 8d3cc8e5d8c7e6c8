"""Sums, ratios and scores that preserve precision and handle division by zero."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    length,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from farelake.functions import as_column

MONEY = "decimal(22,2)"
PERCENT = "decimal(5,2)"


def money_sum(column: Column | str) -> Column:
    """Sum a monetary column, returning 0 if the group has no non-null values."""
    return zeroifnull(F.sum(column)).cast(MONEY)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0 or null."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def rounded_ratio(numerator: Column | str, count: Column | str) -> Column:
    """Divide an amount or count by a count, rounding half away from zero to two decimal places.

    Decimal arithmetic avoids floating-point error that would round a quotient such as 1.005 down.
    """
    quotient = try_divide(
        as_column(numerator).cast(MONEY), as_column(count).cast("bigint")
    )
    return F.round(quotient, 2).cast(MONEY)


def mean(column: Column | str) -> Column:
    """Compute the mean of a decimal column with a scale of at most 2, at full double precision.

    ``avg`` only extends the column's scale by four digits. Dividing two integers also ensures that
    equal means produce the same double, regardless of the underlying sums and counts.
    """
    return ratio(F.sum(column) * 100, F.count(column) * 100)


def quality_score(checked_count: Column | str, failed_count: Column | str) -> Column:
    """Return the percentage of checks passed, to two decimal places, or 100 if there were none."""
    passed_count = as_column(checked_count) - as_column(failed_count)
    return coalesce(rounded_ratio(passed_count * 100, checked_count), lit(100))


def null_below(column: Column | str, lower_bound: Column | int) -> Column:
    """Replace values below ``lower_bound`` with null."""
    value = as_column(column)
    return when(value < lower_bound, None).otherwise(value)


def clip_lower(column: Column | str, lower_bound: Column | int) -> Column:
    """Clip values to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(column)
    return when(value < lower_bound, lower_bound).otherwise(value)


def bucketize(
    column: Column | str, thresholds: Mapping[str, int], default_label: str
) -> Column:
    """Return the label of the highest threshold the value meets, otherwise ``default_label``."""
    label = lit(default_label)
    for name in sorted(thresholds, key=thresholds.get):
        label = when(as_column(column) >= thresholds[name], name).otherwise(label)
    return label


def id_range(column: Column | str) -> Column:
    """Return the lower bound of an ID's range, for partitioning by monotonically increasing IDs.

    Ranges start at 4,096 IDs wide and then grow, staying under 1% of their lower bound. A trillion
    IDs therefore need fewer than 3,000 ranges, and the latest IDs share a relatively small one.
    """
    value = as_column(column)
    low_bits = greatest(length(F.bin(value)) - 8, lit(12))
    return call_function(
        "shiftleft", call_function("shiftright", value, low_bits), low_bits
    )
