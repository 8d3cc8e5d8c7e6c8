"""Business rules for trip pricing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when, zeroifnull

# Pickup hours when surge pricing applies, and the surge multiplier.
RUSH_HOURS = (7, 8, 17, 18)
SURGE_FACTOR = 1.5


def sum_fare_components() -> Column:
    """Sum fare, tip and tax, treating nulls as 0."""
    total = (
        zeroifnull("fare_amount") + zeroifnull("tip_amount") + zeroifnull("tax_amount")
    )
    return total.cast("decimal(12,2)")


def surge_multiplier(
    hours: Sequence[int] = RUSH_HOURS, factor: float = SURGE_FACTOR
) -> Column:
    """Return ``factor`` if the pickup hour is in ``hours``, otherwise 1."""
    return when(col("pickup_hour").isin(*hours), factor).otherwise(1.0)
