"""Connected components of an undirected graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and even a long chain converges in a
number of iterations that is polylogarithmic in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tidemart.operators.joins import lookup_join
from tidemart.storage.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = lookup_join(
        edges, min_neighbours.withColumnRenamed("high", "low"), ["low"]
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = lookup_join(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a star's root or a leaf with one edge to its root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    nodes = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return nodes.filter("hangs AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of a two-column edge list with the smallest node in their ``component``.

    The smallest nodes are omitted: a ``node`` missing from the result is its own label.
    """
    pairs = edges.toDF("a", "b").filter("a <> b")
    pairs = pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    forest = materialize(pairs.distinct(), "components")
    while not _has_converged(forest):
        forest = materialize(_small_star(_large_star(forest)), "components")
    return forest.selectExpr("high AS node", "low AS component")
