"""Tests that validate the models against held-out data and closed-form solutions."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from farelake.models import queries
from farelake.models.churn import churn_scores
from farelake.models.demand import forecast_requests
from farelake.models.rating_effects import rating_effects
from farelake.models.sql import CHURN_LABELS, HOURLY_REQUESTS, RATED_TRIPS
from farelake.silver.entities import DRIVERS, LOCATIONS, TRIPS
from tests.compare import assert_same_rows, column, run_sql, values
from tests.rows import at, driver, make_dataframe, location, on, trip


def test_churn_model_beats_base_rate_on_held_out_customers(spark, large_source_dir):
    scored_df = queries.churn_model(spark, large_source_dir)
    assert_same_rows(
        scored_df.drop("churn_probability"), run_sql(CHURN_LABELS, large_source_dir)
    )
    scored_pdf = scored_df.toPandas()
    held_out = scored_pdf[scored_pdf.held_out]
    base_rate = scored_pdf[~scored_pdf.held_out].churned.mean()
    brier_score = ((held_out.churn_probability - held_out.churned) ** 2).mean()
    assert scored_pdf.churn_probability.between(0, 1).all()
    assert brier_score <= 0.9 * ((base_rate - held_out.churned) ** 2).mean()


@pytest.mark.parametrize("returning", [[], [1], [1, 2]])
def test_churn_model_ignores_held_out_labels_and_handles_small_samples(
    spark, returning
):
    def predict_churn(returning_ids):
        history = [trip(n, customer_id=n, pickup_datetime=at(n)) for n in (1, 2, 3)]
        later_trips = [
            trip(10 + n, customer_id=n, pickup_datetime=at(20)) for n in returning_ids
        ]
        trips_df = TRIPS.cleanse(make_dataframe(spark, "trips", *history, *later_trips))
        scored_df = churn_scores(
            trips_df, on(10), on(30), held_out=col("customer_id") == 3
        )
        return column(scored_df, "churn_probability")

    probabilities = predict_churn(returning)
    assert len(probabilities) == 3 and all(
        0 <= probability <= 1 for probability in probabilities
    )
    assert predict_churn([*returning, 3]) == pytest.approx(probabilities)


def test_forecast_beats_mean_baseline_on_held_out_month(spark, large_source_dir):
    hourly_requests = values(run_sql(HOURLY_REQUESTS, large_source_dir))
    actuals, august_totals = Counter(), Counter()
    for city, hour, count in hourly_requests:
        actuals[city, hour] = count
        august_totals[city] += count * (
            datetime(2026, 8, 1) <= hour < datetime(2026, 9, 1)
        )
    rows = values(queries.demand_forecast(spark, large_source_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 720 * len(august_totals)
    assert all(actual == actuals[city, hour] for city, hour, actual, _ in rows)
    model_sse = sum((forecast - actual) ** 2 for _, _, actual, forecast in rows)
    baseline_sse = sum(
        (august_totals[city] / 744 - actual) ** 2 for city, _, actual, _ in rows
    )
    assert model_sse <= 0.85 * baseline_sse


def test_forecast_has_no_data_leakage_from_forecast_period(spark):
    def get_forecasts(*days):
        raw_df = make_dataframe(
            spark, "trips", *(trip(day, request_datetime=at(day)) for day in days)
        )
        locations_df = LOCATIONS.cleanse(
            make_dataframe(spark, "locations", location(1))
        )
        forecast_df = forecast_requests(
            TRIPS.cleanse(raw_df), locations_df, on(8), on(9)
        )
        return values(forecast_df, "hour_start", "forecast_requests")

    assert get_forecasts(1, 2) == get_forecasts(1, 2, 8, 9)


def test_rating_effects_match_trip_level_ridge_regression(spark, source_dir):
    trips_pdf = run_sql(RATED_TRIPS, source_dir).to_pandas()
    design = pd.get_dummies(
        trips_pdf[["vehicle", "location_code"]], prefix=["vehicle", "location"]
    )
    matrix = design.to_numpy(float)
    mean = trips_pdf.rating.mean()
    normal_matrix = matrix.T @ matrix + 10 * np.eye(matrix.shape[1])
    effects = np.linalg.solve(normal_matrix, matrix.T @ (trips_pdf.rating - mean))
    rows = values(queries.rating_effects(spark, source_dir))
    actual = {f"{factor}_{label}": rating for factor, label, _, rating in rows}
    assert actual == pytest.approx(dict(zip(design.columns, mean + effects)), abs=1e-9)
    assert {f"{factor}_{label}": count for factor, label, count, _ in rows} == dict(
        design.sum()
    )


def test_solver_matches_closed_form_solution_and_keeps_only_last_checkpoint(spark):
    ratings = [
        (1, 1, 5.0),
        (1, 2, 4.0),
        (2, 2, 1.5),
        (2, 2, 2.0),
        (2, 1, 9.9),
        (1, 1, None),
    ]
    trip_records = [
        trip(
            trip_id,
            driver_id=driver_id,
            pickup_location_id=location_id,
            driver_rating=rating,
        )
        for trip_id, (driver_id, location_id, rating) in enumerate(ratings)
    ]
    input_dfs = (
        TRIPS.cleanse(make_dataframe(spark, "trips", *trip_records)),
        DRIVERS.cleanse(
            make_dataframe(spark, "drivers", driver(1), driver(2, vehicle_make="Corvo"))
        ),
        LOCATIONS.cleanse(make_dataframe(spark, "locations", location(1), location(2))),
    )
    # One-hot columns for the two locations, then the two vehicles, each sorted by label.
    design = np.array([[1, 0, 0, 1], [0, 1, 0, 1], [0, 1, 1, 0], [0, 1, 1, 0]])
    targets = np.array([5.0, 4.0, 1.5, 2.0])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(4), design.T @ (targets - targets.mean())
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*"))
    actual = [rating for *_, rating in values(rating_effects(*input_dfs))]
    assert actual == pytest.approx(targets.mean() + effects, abs=1e-9)
    assert len(set(checkpoint_dir.glob("*")) - checkpoints_before) == 1
    assert (
        values(rating_effects(input_dfs[0].where("driver_id = 9"), *input_dfs[1:]))
        == []
    )
