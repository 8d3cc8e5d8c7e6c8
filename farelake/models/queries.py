"""Entry points that run each model on a directory of raw extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.models import rating_effects as effects
from farelake.models.churn import churn_scores
from farelake.models.demand import forecast_requests
from farelake.silver.tables import make_cleansing_reader


def churn_model(
    spark: SparkSession,
    source_dir: str,
    history_end: date = date(2026, 6, 30),
    outcome_end: date = date(2026, 9, 30),
) -> DataFrame:
    """Predict each customer's churn probability, holding out 20% of customers from training."""
    trips = make_cleansing_reader(spark, source_dir)("trips")
    return churn_scores(
        trips, history_end, outcome_end, held_out=col("customer_id") % 5 == 0
    )


def demand_forecast(
    spark: SparkSession,
    source_dir: str,
    start_date: date = date(2026, 9, 1),
    end_date: date = date(2026, 9, 30),
) -> DataFrame:
    """Return forecast and actual ride requests for each city and hour in the date range."""
    read_silver = make_cleansing_reader(spark, source_dir)
    return forecast_requests(
        read_silver("trips"), read_silver("locations"), start_date, end_date
    )


def rating_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate driver ratings by vehicle and by pickup location, each adjusted for the other."""
    read_silver = make_cleansing_reader(spark, source_dir)
    return effects.rating_effects(
        read_silver("trips"), read_silver("drivers"), read_silver("locations")
    )
