"""Hourly demand forecasts per city, from recent weekly volume and an hour-of-week profile."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from farelake.functions.times import hour_start
from farelake.reporting.places import with_pickup_city
from farelake.sources.scratch import materialize

_HOUR_OF_WEEK = "weekday(day) * 24 + hour AS hour_of_week"


def forecast_requests(
    trips: DataFrame,
    locations: DataFrame,
    start_date: date,
    end_date: date,
    recent_weeks: int = 6,
    prior_requests: int = 5000,
) -> DataFrame:
    """Return forecast and actual hourly requests from ``start_date`` through ``end_date``.

    Forecasts use only earlier requests. A city's weekly volume is its mean over the last
    ``recent_weeks``. Its profile is its share of requests in each hour of the week, shrunk towards
    the global profile with a pseudo-count of ``prior_requests``. Small cities therefore rely mostly
    on the global profile and large cities on their own data.
    """
    hourly_counts = materialize(
        with_pickup_city(trips, locations)
        .selectExpr(
            "city", "to_date(request_datetime) AS day", "hour(request_datetime) AS hour"
        )
        .groupBy("city", "day", "hour")
        .agg(count("*").alias("requests"))
    )
    history = hourly_counts.filter(col("day") < start_date).selectExpr(
        "*", _HOUR_OF_WEEK
    )

    lookback_start = lit(start_date - timedelta(weeks=recent_weeks))
    recent_requests = zeroifnull(
        F.sum(when(col("day") >= lookback_start, col("requests")))
    )
    weeks_observed = (
        datediff(lit(start_date), greatest(F.min("day"), lookback_start)) / 7
    )
    cities = history.groupBy("city").agg(
        (recent_requests / weeks_observed).alias("weekly_requests"),
        F.sum("requests").alias("city_requests"),
    )
    city_profile = history.groupBy("city", "hour_of_week").agg(
        F.sum("requests").alias("own_requests")
    )
    global_share = F.sum("requests") / F.sum(F.sum("requests")).over(
        Window.partitionBy()
    )
    global_profile = history.groupBy("hour_of_week").agg(
        global_share.alias("overall_share")
    )

    smoothed_requests = (
        zeroifnull("own_requests") + zeroifnull("overall_share") * prior_requests
    )
    share = smoothed_requests / (col("city_requests") + prior_requests)
    return (
        _with_hourly_grid(cities, start_date, end_date)
        .join(global_profile, "hour_of_week", "left")
        .join(city_profile, ["city", "hour_of_week"], "left")
        .join(hourly_counts, ["city", "day", "hour"], "left")
        .select(
            "city",
            hour_start("day", "hour").alias("hour_start"),
            zeroifnull("requests").alias("actual_requests"),
            (col("weekly_requests") * share).alias("forecast_requests"),
        )
    )


def _with_hourly_grid(cities: DataFrame, start_date: date, end_date: date) -> DataFrame:
    num_hours = 24 * ((end_date - start_date).days + 1)
    return (
        cities.withColumn("step", explode(sequence(lit(0), lit(num_hours - 1))))
        .withColumn("day", date_add(lit(start_date), expr("CAST(step DIV 24 AS int)")))
        .selectExpr("*", "step % 24 AS hour")
        .selectExpr("*", _HOUR_OF_WEEK)
    )
