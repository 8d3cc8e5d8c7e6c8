"""Estimation of separate vehicle and pickup location effects on driver ratings.

A rating is modelled as the overall mean plus a vehicle effect plus a location effect, fitted by
ridge regression. The fit needs only the trip count and rating sum per vehicle and location pair.
"""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, zeroifnull

from farelake.gold.star import deduplicate_by_driver_id
from farelake.operators.joins import lookup_join
from farelake.silver.entities import completed
from farelake.sources.scratch import materialize, release_materialized

# The solver stops once every effect is within this distance of the exact solution.
TOLERANCE = 1e-9

_LABEL_KEYS = ["factor", "label"]


def rating_effects(
    trips: DataFrame, drivers: DataFrame, locations: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Return the adjusted rating of each vehicle and location, controlling for the other factor.

    ``penalty`` is the L2 regularization strength and must be positive. It shrinks labels with few
    trips towards the mean.
    """
    pairs = materialize(_pair_totals(trips, drivers, locations))
    label_count, mean_rating = pairs.agg(
        count_distinct(*_LABEL_KEYS), zeroifnull(F.sum("ratings") / F.sum("trips"))
    ).first()
    equations = pairs.groupBy(*_LABEL_KEYS).agg(
        F.sum("trips").alias("rated_trips"),
        (F.sum("trips") + lit(penalty)).alias("diagonal"),
        (F.sum("ratings") - F.sum("trips") * mean_rating).alias("residual"),
    )
    effects = _solve_conjugate_gradient(equations, pairs, penalty, label_count)
    release_materialized(pairs)
    return effects.select(
        *_LABEL_KEYS,
        "rated_trips",
        (col("effect") + mean_rating).alias("adjusted_rating"),
    )


def _pair_totals(
    trips: DataFrame, drivers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count trips and sum ratings per vehicle and location, emitting each pair in both orders."""
    vehicles = deduplicate_by_driver_id(drivers).selectExpr(
        "driver_id", "vehicle_make || '/' || vehicle_model AS vehicle"
    )
    pickup_locations = locations.selectExpr(
        "location_id AS pickup_location_id", "location_code"
    )
    rated_trips = completed(trips).filter("driver_rating BETWEEN 1 AND 5")
    rated_trips = rated_trips.select("driver_id", "pickup_location_id", "driver_rating")
    rated_trips = lookup_join(
        rated_trips, pickup_locations, ["pickup_location_id"], "inner"
    )
    return (
        lookup_join(rated_trips, vehicles, ["driver_id"], "inner")
        .groupBy("vehicle", "location_code")
        .agg(
            count("*").alias("trips"),
            F.sum("driver_rating").cast("double").alias("ratings"),
        )
        .selectExpr(
            "trips",
            "ratings",
            """stack(2,
                'vehicle', vehicle, 'location', location_code,
                'location', location_code, 'vehicle', vehicle
            ) AS (factor, label, other_factor, other_label)""",
        )
    )


def _solve_conjugate_gradient(
    equations: DataFrame, pairs: DataFrame, penalty: float, label_count: int
) -> DataFrame:
    """Solve by preconditioned conjugate gradient, storing the vectors as DataFrame columns.

    The Chronopoulos-Gear variant lets all inner products be computed while the state is
    materialized, so each iteration is a single Spark action. Each state is released once the next
    is written. No eigenvalue is below ``penalty``, so the error is at most the residual norm
    divided by ``penalty``.
    """
    residual = col("residual")
    scaled_residual = expr("residual / diagonal")
    dot_terms = {
        "alignment": residual * scaled_residual,
        "curvature": col("product") * scaled_residual,
    }
    dot_terms["squares"] = residual * residual
    zeros = dict.fromkeys(["effect", "direction", "image"], lit(0.0))
    state = checkpoint = materialize(equations.withColumns(zeros))
    prev_rho, alpha = math.inf, 1.0
    for _ in range(10 * label_count + 1):
        observation = Observation()
        metrics = (
            zeroifnull(F.sum(term)).alias(name) for name, term in dot_terms.items()
        )
        prev_checkpoint = checkpoint
        checkpoint = materialize(
            _with_matrix_product(state, pairs).observe(observation, *metrics)
        )
        release_materialized(prev_checkpoint)
        rho, curvature, squared_norm = map(observation.get.get, dot_terms)
        if math.sqrt(squared_norm) <= TOLERANCE * penalty:
            return checkpoint
        beta = rho / prev_rho
        prev_rho = rho
        alpha = rho / (curvature - beta * rho / alpha)
        direction = scaled_residual + col("direction") * beta
        direction_matvec = col("product") + col("image") * beta
        updates = {
            "effect": col("effect") + direction * alpha,
            "residual": residual - direction_matvec * alpha,
        }
        state = checkpoint.withColumns(
            {"direction": direction, "image": direction_matvec, **updates}
        )
    raise ArithmeticError(
        f"The effects did not converge; the squared residual is still {squared_norm}"
    )


def _with_matrix_product(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the ``product`` of the normal matrix and the Jacobi-preconditioned residual."""
    scaled_residuals = state.selectExpr(
        "factor AS other_factor",
        "label AS other_label",
        "residual / diagonal AS scaled",
    )
    off_diagonal_sums = (
        lookup_join(pairs, scaled_residuals, ["other_factor", "other_label"], "inner")
        .groupBy(*_LABEL_KEYS)
        .agg(expr("sum(trips * scaled) AS coupling"))
    )
    product = expr("residual + coupling")
    return (
        state.join(off_diagonal_sums, _LABEL_KEYS)
        .withColumn("product", product)
        .drop("coupling")
    )
