"""Random walks over a graph given as an edge list of ``source``, ``target`` and ``share``.

``share`` is the transition probability, and sums to 1 over each source's outgoing edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tidemart.operators.joins import lookup_join
from tidemart.storage.scratch import materialize

# Number of iterations chained in one query plan before materializing the result.
CHECKPOINT_INTERVAL = 5


def with_transition_probabilities(
    transitions: DataFrame, source_col: str, count_col: str
) -> DataFrame:
    """Add ``share``: each row's ``count_col`` divided by the total for its ``source_col``."""
    totals = transitions.groupBy(source_col).agg(F.sum(count_col).alias("_total"))
    return lookup_join(transitions, totals, [source_col]).selectExpr(
        *transitions.columns, f"{count_col} / _total AS share"
    )


def page_rank(edges: DataFrame, steps: int, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank ``value`` of each ``node`` over ``steps`` iterations.

    Ranks start uniform, and the rank of dangling nodes is redistributed to all nodes. Instead of
    summing it after every iteration, a virtual node receives a copy of all contributions to
    dangling nodes and links to every node. Each iteration then needs only one join and one
    aggregation, with no blocking action on the driver.
    """
    edges = materialize(edges, "links")
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, has_exit)"
    )
    nodes = endpoints.groupBy("node").agg(F.max("has_exit").alias("has_exit"))
    virtual_edges = nodes.select(
        lit(None).alias("source"),
        "node",
        (1 / nodes.agg(count("*")).scalar()).alias("share"),
    )
    transitions = lookup_join(
        edges.toDF("source", "node", "share").union(virtual_edges), nodes, ["node"]
    )
    # The virtual node's ID is null. Wrapping IDs in a struct makes the join null-safe.
    transitions = transitions.selectExpr(
        "named_struct('node', source) AS source",
        "stack(2, node, share, NULL, IF(has_exit, 0, share)) AS (target, share)",
    )
    transitions = transitions.groupBy(
        "source", expr("named_struct('node', target) AS target")
    )
    transitions = materialize(transitions.agg(F.sum("share").alias("share")), "links")

    ranks = transitions.filter("source.node IS NULL").selectExpr(
        "target AS source", "share AS value"
    )
    outgoing_rank_sql = (
        f"{damping}D * value + IF(source.node IS NULL, 1 - {damping}D, 0)"
    )
    for step in range(1, steps + 1):
        contributions = lookup_join(transitions, ranks, ["source"], "inner").groupBy(
            "target"
        )
        ranks = contributions.agg(expr(f"sum(share * ({outgoing_rank_sql}))")).toDF(
            "source", "value"
        )
        if step % CHECKPOINT_INTERVAL == 0 and step < steps:
            ranks = materialize(ranks, "page-rank")
    return ranks.selectExpr("source.node", "value").filter("node IS NOT NULL")


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops, merge parallel edges and renormalize the transition probabilities."""
    grouped = edges.filter("source <> target AND share > 0").groupBy("source", "target")
    merged = grouped.agg(F.sum("share").alias("weight"))
    return materialize(
        with_transition_probabilities(merged, "source", "weight").drop("weight"),
        "links",
    )


def _find_independent_set(edges: DataFrame, seed: int) -> DataFrame:
    """Return an independent set of intermediate nodes, empty only if there are no such nodes.

    Nodes with the lowest in-degree * out-degree go first: eliminating them adds the fewest edges.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, leaves)"
    )
    path_counts = endpoints.groupBy("node").agg(
        expr("count_if(leaves) * count_if(NOT leaves) AS ways")
    )
    ranks = path_counts.filter("ways > 0").selectExpr(
        "node", f"(ways, xxhash64(node, {seed}), node) AS r"
    )
    ranked_edges = lookup_join(
        edges, ranks.toDF("source", "source_rank"), ["source"], "inner"
    )
    ranked_edges = lookup_join(
        ranked_edges, ranks.toDF("target", "target_rank"), ["target"], "inner"
    )
    excluded_nodes = ranked_edges.selectExpr(
        "IF(source_rank > target_rank, source, target) AS node"
    ).distinct()
    return materialize(
        ranks.join(excluded_nodes, "node", "left_anti").select("node"), "nodes"
    )


def compute_hitting_probabilities(edges: DataFrame, goal: str) -> DataFrame:
    """Compute the ``probability`` that a random walk from each ``node`` ever reaches ``goal``.

    Nodes that cannot reach the goal are omitted.

    Uses state elimination: each iteration reroutes the incoming edges of a set of nodes to their
    successors, until every edge ends in an absorbing state. Eliminated nodes are never re-entered,
    so the algorithm terminates, and the result is exact even for cycles with a very low exit
    probability.
    """
    edges = _remove_self_loops(edges.filter(col("source") != goal))
    iteration = 0
    while not (eliminated_nodes := _find_independent_set(edges, iteration)).isEmpty():
        out_edges = lookup_join(
            edges, eliminated_nodes.toDF("source"), ["source"], "left_semi"
        )
        out_edges = out_edges.selectExpr(
            "source AS target", "target AS beyond", "share AS onward"
        )
        rerouted = lookup_join(edges, out_edges, ["target"]).selectExpr(
            "source",
            "coalesce(beyond, target) AS target",
            "share * coalesce(onward, 1) AS share",
        )
        edges = _remove_self_loops(rerouted)
        iteration = iteration + 1
    goal_edges = edges.filter(col("target") == goal).select("source", "share")
    goal_df = edges.sparkSession.range(1, numPartitions=1).select(lit(goal), lit(1.0))
    return goal_edges.union(goal_df).toDF("node", "probability")
