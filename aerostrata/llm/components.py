"""Connected components using union-find within tasks and star contraction across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.tables import materialize_with_metric, stored
from aerostrata.operators.lookups import join_lookup


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into a forest where `roots[i]` is the smallest index connected to `i`.

    A task can then emit one (index, root) pair per node instead of all its edges, with the same
    connectivity.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of the edges (`node`, `other`) to its component's `root`.

    The root is the smallest node in the component. Large-star and small-star steps alternate until
    every component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond"). The
    edge count never grows, and high-degree nodes are only aggregated or joined; their neighbours
    are never collected into a list.
    """
    directed_edges = input_edges.filter("node != other").select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    while True:
        edges = stored(directed_edges.distinct(), "links")
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (root, other)"
        )
        node_stats = symmetric_edges.groupBy("root").agg(
            F.min(F.least("root", "other")).alias("lowest"),
            F.expr("bool_or(other < root) AND count(*) > 1").alias("inner"),
        )
        node_stats, num_inner_nodes = materialize_with_metric(
            node_stats, "stars", F.count_if("inner")
        )
        if not num_inner_nodes:
            return edges
        large_star = join_lookup(edges, node_stats, ["root"], "inner")
        directed_edges = _small_star(large_star.selectExpr("node", "lowest AS root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return join_lookup(edges, min_neighbours, ["node"], "inner").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `root` and `component_id` (the component's minimum `first_id`) to distinct nodes."""
    roots = find_component_roots(edges)
    members = roots.union(roots.selectExpr("root AS node", "root").distinct())
    members_with_ids = stored(
        members.join(nodes.select("node", "first_id"), "node"), "members"
    )
    component_ids = members_with_ids.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = join_lookup(members_with_ids, component_ids, ["root"], "inner").drop(
        "first_id"
    )
    return nodes.join(labels, "node", "left").withColumns(
        {
            "root": F.coalesce("root", "node"),
            "component_id": F.coalesce("component_id", "first_id"),
        }
    )
