"""Date and time helpers. All timestamps are naive UTC and independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    dayofmonth,
    inline,
    lit,
    make_dt_interval,
    month,
    struct,
    to_date,
    trunc,
    weekday,
    year,
)

from farelake.functions import as_column


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, after truncating both to whole seconds."""
    origin = timestamp(datetime.min)
    return (as_column(end) - origin).cast("bigint") - (as_column(start) - origin).cast(
        "bigint"
    )


def hour_start(day: Column | str, hour: Column | str) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return as_column(day).cast("timestamp_ntz") + make_dt_interval(
        hours=as_column(hour)
    )


def period_start(column: Column | str, grain: str) -> Column:
    """Truncate a date or timestamp to the start date of its day, week, month, quarter or year."""
    date_col = to_date(column)
    return date_col if grain == "day" else trunc(date_col, grain)


def explode_periods(column: Column | str, grains: Sequence[str]) -> Column:
    """Explode a date into one (``grain``, ``period_start``) row per grain."""
    return inline(array(*(_period_struct(column, grain) for grain in grains)))


def _period_struct(column: Column | str, grain: str) -> Column:
    return struct(
        lit(grain).alias("grain"), period_start(column, grain).alias("period_start")
    )


def date_key(column: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (
        year(column).cast("bigint") * 10000 + month(column) * 100 + dayofmonth(column)
    )


def iso_weekday(column: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (weekday(column) + 1).cast("bigint")
