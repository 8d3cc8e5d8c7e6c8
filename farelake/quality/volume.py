"""Volume anomaly detection for loads that succeed with unusually low or high row counts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lead,
    nullifzero,
    sequence,
    when,
)

from farelake.functions.numbers import ratio
from farelake.quality.rules import CRITICAL, WARNING


def volume_anomalies(
    df: DataFrame,
    lookback_days: int = 7,
    critical_threshold: Fraction = Fraction(1, 10),
    expected_range: tuple[Fraction, Fraction] = (Fraction(1, 2), Fraction(2)),
) -> DataFrame:
    """Compare daily row counts with the trailing mean per ``source_table`` and assign a severity.

    Missing days between the first and last ``load_date`` are filled with a count of 0. The window
    functions run over one row per table and day.
    """
    date_window = Window.partitionBy("source_table").orderBy("load_date")
    fill_end_date = coalesce(
        date_sub(lead("load_date").over(date_window), 1), "load_date"
    )
    daily_counts = (
        df.groupBy("source_table", "load_date")
        .count()
        .withColumn("days", sequence("load_date", fill_end_date))
        .withColumn("day", explode("days"))
        .withColumn("row_count", expr("IF(day = load_date, count, 0)"))
        .selectExpr("source_table", "day AS load_date", "row_count")
    )
    trailing_window = date_window.rowsBetween(-lookback_days, -1)
    trailing_sum = when(
        count("*").over(trailing_window) == lookback_days,
        F.sum("row_count").over(trailing_window),
    )

    def compare_ratio(threshold: Fraction) -> Column:
        """Return a value with the sign of ``volume_ratio - threshold``, using integer math."""
        scaled_count = col("row_count") * (lookback_days * threshold.denominator)
        return scaled_count - nullifzero("history") * threshold.numerator

    severity = (
        when(compare_ratio(critical_threshold) <= 0, CRITICAL)
        .when(
            (compare_ratio(expected_range[0]) < 0)
            | (compare_ratio(expected_range[1]) > 0),
            WARNING,
        )
        .otherwise("OK")
    )
    return daily_counts.withColumn("history", trailing_sum).select(
        "source_table",
        "load_date",
        "row_count",
        (col("history") / lookback_days).alias("baseline"),
        ratio(col("row_count") * lookback_days, "history").alias("volume_ratio"),
        severity.alias("severity"),
    )
