"""Shortest paths and PageRank over an edge table with string columns `origin` and `destination`.

Each pass is materialized to shared scratch storage to truncate the lineage, so a lost executor
requires recomputing at most the current pass.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aerostrata.operators.lookups import join_lookup
from aerostrata.sinks.scratch import materialize_and_count, materialized

# Batch several power iteration steps into one query plan and one write.
_STEPS_PER_PASS = 6


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path's `hops` and `first_stop` for each connected pair of distinct nodes.

    Ties are broken by the smallest first stop. The search is breadth-first: each pass expands
    the frontier and writes only newly discovered pairs.
    """
    pair_keys = ["origin", "destination"]
    not_self_loop = "origin != destination"
    unique_edges, frontier_size = materialize_and_count(
        edges.filter(not_self_loop).select(*pair_keys).distinct(), "links"
    )
    visited = frontier = unique_edges.withColumns(
        {"hops": F.lit(1), "first_stop": F.col("destination")}
    )
    next_edges = unique_edges.toDF("via", "destination")
    agg_exprs = (F.min("hops") + 1).alias("hops"), F.min("first_stop").alias(
        "first_stop"
    )
    while frontier_size:
        prefixes = frontier.withColumnRenamed("destination", "via")
        paths = (
            join_lookup(prefixes, next_edges, ["via"], "inner")
            .filter(not_self_loop)
            .groupBy(*pair_keys)
            .agg(*agg_exprs)
        )
        frontier, frontier_size = materialize_and_count(
            paths.join(visited, pair_keys, "left_anti"), "hops"
        )
        visited = visited.unionByName(frontier)
    return visited


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute weighted PageRank, returning a `rank` for each `node`. Ranks sum to 1.

    Edges must be distinct and have a positive `weight`.

    Dangling nodes distribute their rank uniformly. This only rescales the result, so the ranks
    are the normalised solution of `score = base + damped inflow` for any base. Each pass uses
    the base that preserves the total score, which converges fastest. Iteration stops once the
    L1 error of the ranks is guaranteed to be within `tolerance`.
    """
    endpoints = edges.selectExpr(
        "stack(2, origin, double(weight), destination, 0d) AS (node, outflow)"
    )
    nodes, node_count = materialize_and_count(
        endpoints.groupBy("node").agg(F.sum("outflow").alias("outflow")), "nodes"
    )
    if not node_count:
        return nodes.toDF("node", "rank")
    transition_weight = (F.col("weight") * damping / F.col("outflow")).alias("share")
    transitions = join_lookup(
        edges.withColumnRenamed("origin", "node"), nodes, ["node"], "inner"
    )
    transitions = materialized(
        transitions.select("node", "destination", transition_weight), "shares"
    )

    def propagate_scores(scores: DataFrame, base_scores: DataFrame) -> DataFrame:
        inflow = join_lookup(transitions, scores, ["node"], "inner")
        inflow = inflow.selectExpr("destination AS node", "share * score AS score")
        grouped = base_scores.unionByName(inflow, allowMissingColumns=True).groupBy(
            "node"
        )
        return grouped.agg(
            *(F.sum(name).alias(name) for name in ("score", "before", "outflow"))
        )

    scores, base = nodes.withColumn("score", F.lit(1.0)), 1 - damping
    contraction_factor = damping**_STEPS_PER_PASS
    while True:
        base_scores = scores.withColumns(
            {"before": F.col("score"), "score": F.lit(base)}
        )
        for _ in range(_STEPS_PER_PASS):
            scores = propagate_scores(scores, base_scores)
        observation = Observation()
        metrics = (
            "sum(score)",
            "sum(if(outflow > 0, score, 0))",
            "sum(abs(score - before))",
        )
        scores = materialized(
            scores.observe(observation, *map(F.expr, metrics)), "ranks"
        )
        total, non_dangling_total, l1_delta = observation.get.values()
        if (
            2 * l1_delta * contraction_factor
            <= tolerance * (1 - contraction_factor) * total
        ):
            return scores.select("node", (F.col("score") / total).alias("rank"))
        base = (total - damping * non_dangling_total) / node_count
