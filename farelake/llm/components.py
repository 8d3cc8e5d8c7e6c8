"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from farelake.operators.joins import lookup_join
from farelake.sources.scratch import materialize, release_materialized


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` is a two-column edge list. The number of rounds is logarithmic in component size, and
    the edge count never grows. Neighbours are only aggregated or joined with salting, so a
    high-degree node cannot overload a single task. Every round is materialized to shared storage.
    """
    endpoints = [
        greatest(*pairs.columns).alias("high"),
        least(*pairs.columns).alias("low"),
    ]
    edges = materialize(pairs.select(endpoints).filter("high > low").distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            previous_edges = edges
            edges = materialize(step(edges).distinct())
            release_materialized(previous_edges)
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges).toDF("low", "least"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").isEmpty()
