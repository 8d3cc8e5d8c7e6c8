"""Customer churn prediction using logistic regression on ride recency, frequency and cadence."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from farelake import defaults
from farelake.silver.entities import completed
from farelake.sources.scratch import materialize

# Lookback windows for the recent ride count features, in days before the cutoff.
RECENT_WINDOWS = (30, 90, 180)


def churn_scores(
    trips: DataFrame, history_end: date, outcome_end: date, held_out: Column
) -> DataFrame:
    """Predict churn probability for every customer who completed a trip up to ``history_end``.

    A customer has ``churned`` if they completed no trips after ``history_end`` and up to
    ``outcome_end``. Features use only the history period. Customers matching ``held_out`` are
    excluded from training so that they can be used for evaluation.
    """
    customers = _build_customer_features(trips, history_end, outcome_end).withColumn(
        "held_out", held_out
    )
    customers = materialize(customers)
    probability = _fit_churn_model(customers.filter("NOT held_out")).alias(
        "churn_probability"
    )
    return customers.select("customer_id", "held_out", "churned", probability)


def _build_customer_features(
    trips: DataFrame, history_end: date, outcome_end: date
) -> DataFrame:
    """Return one row per customer, with the churn label and an array of log-scaled ``features``."""
    trip_date = col("trip_date")
    in_history = trip_date.between(defaults.FIRST_BUSINESS_DAY, history_end)
    in_outcome = trip_date.between(history_end + timedelta(days=1), outcome_end)
    age_days = when(in_history, datediff(lit(history_end), trip_date))
    num_rides = count(age_days)
    recency = F.min(age_days)
    tenure = F.max(age_days)
    # Expected number of rides since the customer's last trip, at their historical ride rate.
    missed_rides = recency * num_rides / (tenure - recency + 30)
    recent_rides = [count_if(age_days < days) for days in RECENT_WINDOWS]
    features = array(
        *map(log1p, [num_rides, recency, tenure, missed_rides, *recent_rides])
    )
    churned = ~bool_or(in_outcome)
    return (
        completed(trips)
        .groupBy("customer_id")
        .agg(
            num_rides.alias("rides"),
            features.alias("features"),
            churned.alias("churned"),
        )
        .filter("rides > 0")
    )


def _fit_churn_model(train_df: DataFrame) -> Column:
    """Return the fitted probability expression, or a smoothed churn rate if a class is missing."""
    num_customers, num_churned = train_df.agg(count("*"), count_if("churned")).first()
    if num_churned in (0, num_customers):
        return lit((num_churned + 1) / (num_customers + 2))
    examples = train_df.select(
        array_to_vector(col("features")).alias("features"),
        col("churned").cast("double").alias("label"),
    )
    # An L2 penalty of 1/n limits overfitting on small samples and is negligible on large ones.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1 / num_customers, tol=1e-3
    )
    model = regression.fit(examples)
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
