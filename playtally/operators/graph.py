"""Iterative graph algorithms on edge tables. Iterations are checkpointed to shared tables to truncate the lineage."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, least, lit

from playtally.functions.columns import total
from playtally.operators.frames import union_by_name
from playtally.operators.joins import HotKeys, lookup_join
from playtally.sources.scratch import materialize, successive_tables

_STEPS_BETWEEN_CHECKS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node connected to it by the edges (`source`, `target`).

    The smallest node of each component is omitted from the result. Implements the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count
    never grows, and a chain of n nodes converges in about log n iterations.
    """
    oriented_edges = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    with successive_tables() as checkpoint:
        links, steps = checkpoint(
            oriented_edges.filter("high <> low").distinct()
        ), cycle((_large_star, _small_star))
        while not _is_star_forest(links):
            links = checkpoint(next(steps)(links).distinct())
        return materialize(
            links.select(col("high").alias("node"), col("low").alias("component"))
        )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest neighbour, if it has a smaller one."""
    joined_df = _with_smallest_neighbour(links, "low")
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    joined_df = _with_smallest_neighbour(links, "high")
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    )


def _with_smallest_neighbour(links: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = links.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    return lookup_join(
        links.select("high", "low"),
        min_neighbours.withColumnRenamed("node", endpoint_col),
        endpoint_col,
        "left",
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Compute each `node`'s PageRank `score`. Scores sum to 1 and have a relative error of at most `tolerance`.

    Args:
        nodes: One row per `node`.
        edges: `source`, `target` and `weight`. Dangling nodes distribute their score uniformly over all nodes.

    In the exact solution, the base score (the part not received through edges) is the same for every node.
    Scores are a non-negative linear function of the base scores, so the spread of the base scores bounds every
    score's relative error. This bound is the convergence criterion.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transition_weight = (damping * col("weight") / col("outgoing")).alias("share")
    transitions = materialize(
        lookup_join(edges, out_weights, "source").select(
            col("source").alias("node"), "target", transition_weight
        )
    )
    hot_keys = HotKeys(transitions, ["node"])

    def compute_contributions(scores: DataFrame, output_col: str) -> DataFrame:
        return hot_keys.join(transitions, scores).selectExpr(
            "target AS node", f"score * share AS {output_col}"
        )

    base_score = expr("score - inflow")
    scores = nodes.select("node", lit(1.0).alias("score"))
    with successive_tables() as checkpoint:
        while True:
            by_node = union_by_name(
                [scores, compute_contributions(scores, "inflow")]
            ).groupBy("node")
            state = checkpoint(
                by_node.agg(
                    F.max("score").alias("score"), total("inflow").alias("inflow")
                )
            )
            min_base, mean_base, max_base, total_score = state.agg(
                F.min(base_score), avg(base_score), F.max(base_score), F.sum("score")
            ).first()
            if total_score is None or max_base <= min_base * (1 + tolerance):
                return materialize(
                    state.select(
                        "node", (col("score") / lit(total_score)).alias("score")
                    )
                )
            scores = state.select("node", (col("inflow") + mean_base).alias("score"))
            base_df = state.select("node", lit(mean_base).alias("score"))
            for _ in range(_STEPS_BETWEEN_CHECKS):
                scores = (
                    base_df.union(compute_contributions(scores, "score"))
                    .groupBy("node")
                    .agg(F.sum("score").alias("score"))
                )
