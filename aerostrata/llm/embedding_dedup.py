"""Deduplicate embeddings by cosine similarity, using a proximity graph over overlapping clusters.

1. Collapse identical vectors into one node and assign it to the clusters of its nearest centroids.
2. Hash-partition each cluster into shards of bounded size and build each shard's graph in a task.
3. Merge each node's adjacency lists from all its shards.
4. Query every shard of a node's clusters for that node and verify the candidates.
5. Count a sample's edges by brute force, and widen the search if per-edge or per-vector recall is
   too low.

Tasks emit edge counts and a spanning forest, so a large group of near-duplicates is never
materialized as pairs. Every verified edge is merged into the forest. A node's edge count includes
each pair only in its first shared cluster, but is never lower than the count from any one cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
)
from aerostrata.llm.components import union_edges, with_component_ids
from aerostrata.llm.proximity_graph import build, cluster_centres, range_search
from aerostrata.llm.tables import materialize_with_metric, stored
from aerostrata.llm.vectors import to_matrix, l2_normalize, valid_vector
from aerostrata.operators.lookups import join_lookup

# Minimum and target number of sampled vectors per fitted centroid.
_FEWEST_PER_CENTRE, _AMPLE_PER_CENTRE = 16, 256
_MATMUL_BATCH_ROWS = 1024
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building the graph index and checking its recall."""

    # Clusters per node, edges per node in each shard, and beam width of the greedy search.
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    # Each task needs memory for two shards, plus two bytes per pair of their nodes.
    shard_rows: int = 4096
    # Maximum number of vectors collected to fit the centroids and to estimate recall.
    sample_rows: int = 65_536
    audit_rows: int = 2048
    least_recall: float = 0.9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, `kept` and the run's `audited_recall` per row.

    Rows match if their double-precision cosine similarity is at least `least_cosine`.
    `component_id` is the smallest id in the connected component, and the row with that id is kept.
    Raises RuntimeError if even the widest search fails the recall check. `n_links` never exceeds
    the true match count, and `audited_recall` is the fraction of a sample's matches it includes.

    Vectors that are null, zero, or contain a null or non-finite element match nothing, and only
    vectors of the same dimension are compared. Duplicate rows match each other. A row with a null
    id is matched normally but is never kept. Empty input produces an empty result.
    """
    if not -1 <= least_cosine <= 1:
        raise ValueError("least_cosine must be between -1 and 1")
    rows = vectors.select(F.col("vec_id").cast("long"), valid_vector())
    nodes = rows.dropna(subset="vector").groupBy("vector")
    nodes = nodes.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    ).withColumns(
        {
            "node": F.monotonically_increasing_id(),
            "length": F.array_size("vector"),
            "draw": F.xxhash64("vector"),
        }
    )
    nodes, num_nodes = materialize_with_metric(nodes, "distinct-vectors", F.count("*"))
    edges, recall = _find_edges_with_recall_check(
        nodes, num_nodes, least_cosine, settings
    )

    labels = with_component_ids(nodes, edges).join(_count_edges(edges), "node", "left")
    n_links = F.col("copies") - 1 + F.zeroifnull("linked_rows")
    labels = labels.select("vector", n_links.alias("n_links"), "component_id")
    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(rows, labels, ["vector"]).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _find_edges_with_recall_check(
    nodes: DataFrame, size: int, least_cosine: float, settings: GraphSettings
) -> tuple[DataFrame, float]:
    for _ in range(_MAX_ATTEMPTS):
        clustered = _with_clusters(nodes, size, settings)
        num_shards = F.ceil(F.count("*") / settings.shard_rows).alias("shards")
        memberships = clustered.select("length", F.explode("clusters").alias("cluster"))
        shard_counts = stored(
            memberships.groupBy("length", "cluster").agg(num_shards), "cluster-sizes"
        )
        graph = _build_merged_graph(
            _assign_cluster_shards(clustered, shard_counts), settings
        )
        members = _assign_cluster_shards(clustered.join(graph, "node"), shard_counts)
        edges = stored(_searched(members, least_cosine, settings.beam), "found")
        edge_recall, vector_recall = _estimate_recall(
            nodes, edges, least_cosine, settings.audit_rows
        )
        if min(edge_recall, vector_recall) >= settings.least_recall:
            return edges, edge_recall
        doubled = {
            name: 2 * getattr(settings, name) for name in ("overlap", "degree", "beam")
        }
        settings = replace(settings, **doubled)
    raise RuntimeError(
        f"the search finds only {edge_recall:.1%} of the audited links, {vector_recall:.1%} per vector"
    )


def _collect_sample(nodes: DataFrame, rows: int) -> pa.Table:
    return (
        nodes.orderBy("draw").limit(rows).select("node", "length", "vector").toArrow()
    )


def _batch_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small chunks of rows with the same vector dimension, along with their unit vectors."""
    for dim in rows["length"].unique():
        same_dim_rows = rows.filter(pc.equal(rows["length"], dim))
        for start in range(0, same_dim_rows.num_rows, _MATMUL_BATCH_ROWS):
            chunk = same_dim_rows.slice(start, _MATMUL_BATCH_ROWS)
            yield chunk, l2_normalize(to_matrix(chunk["vector"]))


def _unit_vectors_by_dimension(sample: pa.Table) -> dict[int, np.ndarray]:
    """Return the sample's unit vectors, keyed by dimension."""
    chunks_by_dim = {}
    for _, points in _batch_by_dimension(sample):
        chunks_by_dim.setdefault(points.shape[1], []).append(points)
    return {dim: np.vstack(chunks) for dim, chunks in chunks_by_dim.items()}


def _with_clusters(nodes: DataFrame, size: int, settings: GraphSettings) -> DataFrame:
    """Fit centroids on a sample and add each node's nearest `clusters`."""
    overlap = settings.overlap
    # Cluster sizes vary, so leave headroom for most clusters to fit in one shard.
    target_clusters = math.ceil(1.5 * overlap * size / settings.shard_rows)
    sample = _collect_sample(
        nodes, min(settings.sample_rows, _AMPLE_PER_CENTRE * target_clusters)
    )
    centroids_per_vector = min(
        target_clusters / max(sample.num_rows, 1), 1 / _FEWEST_PER_CENTRE
    )
    num_directions = math.ceil(
        target_clusters * _FEWEST_PER_CENTRE / settings.sample_rows
    )
    centroids_bc = nodes.sparkSession.sparkContext.broadcast(
        {
            dim: cluster_centres(points, math.ceil(centroids_per_vector * len(points)))
            for dim, points in _unit_vectors_by_dimension(sample).items()
        }
    )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, points in _batch_by_dimension(batch):
                # Vectors whose dimension is missing from the sample go into a single cluster.
                centroids = centroids_bc.value.get(points.shape[1], points[:1])
                nearest = _nearest_clusters(points, centroids, num_directions, overlap)
                offsets = np.arange(len(points) + 1) * nearest.shape[1]
                yield chunk.append_column(
                    "clusters", to_list_array(nearest.ravel(), offsets)
                )

    nodes = nodes.drop("first_id")
    schema = nodes.withColumn("clusters", F.lit(None).cast("array<long>")).schema
    return stored(nodes.mapInArrow(assign_clusters, schema), "clusters")


def _nearest_clusters(
    points: np.ndarray, centroids: np.ndarray, num_directions: int, overlap: int
) -> np.ndarray:
    """Return each point's nearest clusters, each a (centroid, residual direction) pair.

    The directions are random, which allows more clusters than could be fitted from the sample.
    """
    cosines = points @ centroids.T
    nearest = (-cosines).argsort(axis=1)[:, :overlap]
    cosines = np.take_along_axis(cosines, nearest, axis=1)[:, :, None]
    axes = l2_normalize(
        np.random.default_rng(0).normal(size=(num_directions, points.shape[1]))
    )
    residual_scores = (points[:, None] - cosines * centroids[nearest]) @ (
        axes - axes.mean(axis=0)
    ).T
    top_k = (
        (-cosines - residual_scores)
        .reshape(len(points), -1)
        .argsort(axis=1)[:, :overlap]
    )
    return (
        np.take_along_axis(nearest, top_k // num_directions, axis=1) * num_directions
        + top_k % num_directions
    )


def _assign_cluster_shards(nodes: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return one row per node and `cluster`, hashed to one `shard` of the cluster's `shards`."""
    members = nodes.withColumn("cluster", F.explode("clusters"))
    members = join_lookup(members, sizes, ["length", "cluster"], "inner")
    return members.withColumn("shard", F.pmod("draw", "shards"))


def _build_merged_graph(members: DataFrame, settings: GraphSettings) -> DataFrame:
    """Build shard graphs and merge each node's `neighbours` (at most `overlap` * `degree`)."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        graph = build(
            l2_normalize(to_matrix(shard["vector"])), settings.degree, settings.beam
        )
        nodes = shard["node"].to_numpy()
        is_edge = graph >= 0
        neighbours = to_list_array(
            nodes[graph[is_edge]], lengths_to_offsets(is_edge.sum(axis=1))
        )
        return pa.table({"node": nodes, "neighbours": neighbours})

    shards = members.groupBy("length", "cluster", "shard")
    adjacency_lists = shards.applyInArrow(
        build_shard_graph, "node long, neighbours array<long>"
    )
    merged_neighbours = F.array_distinct(F.flatten(F.collect_list("neighbours")))
    return adjacency_lists.groupBy("node").agg(merged_neighbours.alias("neighbours"))


class _Shard:
    """One shard's nodes and their induced subgraph of the merged graph."""

    def __init__(self, rows: pa.Table, shard_id: pa.Scalar):
        rows = rows.filter(pc.equal(rows["shard"], shard_id)).sort_by("draw")
        self.nodes = rows["node"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.points = l2_normalize(to_matrix(rows["vector"]))
        self.clusters = to_matrix(rows["clusters"])
        offsets = lengths_to_offsets(
            pc.list_value_length(rows["neighbours"]).to_numpy()
        )
        dst = pc.index_in(pc.list_flatten(rows["neighbours"]), pa.array(self.nodes))
        src = offsets_to_row_indices(offsets)
        graph = np.full((rows.num_rows, np.diff(offsets).max() + 1), -1, np.int32)
        graph[src, np.arange(len(src)) - offsets[src]] = dst.fill_null(-1).to_numpy()
        self.graph = np.sort(graph, axis=1)[
            :, -max((graph >= 0).sum(axis=1).max(), 1) :
        ]

    def matches(self, other: "_Shard", least_cosine: float, beam: int) -> np.ndarray:
        """Query this shard with `other`'s nodes and return a boolean (node, query) match matrix."""
        return range_search(self.points, self.graph, other.points, least_cosine, beam)


def _searched(members: DataFrame, least_cosine: float, beam: int) -> DataFrame:
    """Search each cluster's shard pairs and return one row per task and matched `node`.

    Each row has the `cluster`, an `other` node in the same component, and edge counts.
    `linked_nodes` and `linked_rows` count all edges; `first_nodes` and `first_rows` count only
    those whose endpoints share no lower-numbered cluster.
    """

    def search_shard_pair(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard_ids = sorted(
            rows["shard"].unique(), key=lambda shard_id: shard_id.as_py()
        )
        left = _Shard(rows, shard_ids[0])
        right = _Shard(rows, shard_ids[-1])
        _, cluster, low, high = (part.as_py() for part in key)
        matches = left.matches(right, least_cosine, beam)
        if len(shard_ids) == 2:
            matches |= right.matches(left, least_cosine, beam).T
        else:
            # If the partner shard is empty, intra-shard edges are counted by the self-pair task.
            matches = np.triu(matches | matches.T, 1) & (low == high)
        matched_clusters = left.clusters[matches.any(axis=1)]
        first_matches = matches.copy()
        for earlier in np.unique(matched_clusters[matched_clusters < cluster]):
            first_matches[(left.clusters == earlier).any(axis=1)] &= (
                right.clusters != earlier
            ).all(axis=1)
        return _summarize_edges(matches, first_matches, cluster, left, right)

    paired = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    paired = paired.withColumns(
        {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
    )
    return paired.groupBy("length", "cluster", "low", "high").applyInArrow(
        search_shard_pair,
        "node long, cluster long, other long,"
        " linked_nodes long, linked_rows long, first_nodes long, first_rows long",
    )


def _summarize_edges(
    matches: np.ndarray, first: np.ndarray, cluster: int, left: _Shard, right: _Shard
) -> pa.Table:
    nodes = np.append(left.nodes, right.nodes)
    roots = np.arange(len(nodes))
    for start in range(0, len(matches), _MATMUL_BATCH_ROWS // 4):
        left_indices, right_indices = np.nonzero(
            matches[start : start + _MATMUL_BATCH_ROWS // 4]
        )
        union_edges(roots, left_indices + start, right_indices + len(matches))
    columns = {
        "node": nodes,
        "cluster": np.full(len(nodes), cluster),
        "other": nodes[roots],
    }
    for prefix, mask in (("linked", matches), ("first", first)):
        row_counts = np.einsum("ij,j->i", mask, right.copies), np.einsum(
            "ij,i->j", mask, left.copies
        )
        columns[f"{prefix}_nodes"] = np.append(mask.sum(axis=1), mask.sum(axis=0))
        columns[f"{prefix}_rows"] = np.append(*row_counts)
    return pa.table(columns).filter(columns["linked_nodes"] > 0)


def _count_edges(edges: DataFrame) -> DataFrame:
    """Total each node's `linked_nodes` and `linked_rows` across clusters without double counting."""
    count_columns = ("linked_nodes", "linked_rows", "first_nodes", "first_rows")
    per_cluster = edges.groupBy("node", "cluster").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return per_cluster.groupBy("node").agg(
        F.greatest(F.sum("first_nodes"), F.max("linked_nodes")).alias("linked_nodes"),
        F.greatest(F.sum("first_rows"), F.max("linked_rows")).alias("linked_rows"),
    )


def _estimate_recall(
    nodes: DataFrame, edges: DataFrame, least_cosine: float, audit_rows: int
) -> tuple[float, float]:
    """Return a sample's per-edge recall and the mean recall of its vectors that have matches.

    Ground truth comes from comparing the sample with every node. A group of near-duplicates
    contributes quadratically to per-edge recall, so a large one would mask misses in small groups.
    """
    sample = _collect_sample(nodes, audit_rows)
    sample_nodes = sample["node"].to_numpy()
    sample_dims = sample["length"].to_numpy()
    queries_bc = nodes.sparkSession.sparkContext.broadcast(
        _unit_vectors_by_dimension(sample)
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sample_dims), np.int64)
        for batch in batches:
            for _, points in _batch_by_dimension(batch):
                cosines = points @ queries_bc.value.get(points.shape[1], points[:0]).T
                counts[sample_dims == points.shape[1]] += (cosines >= least_cosine).sum(
                    axis=0
                )
        yield pa.record_batch({"node": sample_nodes, "matches": counts})

    matches = nodes.select("length", "vector").mapInArrow(
        count_matches, "node long, matches long"
    )
    # Subtract each sampled node's match with itself.
    ground_truth = (
        matches.groupBy("node")
        .agg((F.sum("matches") - 1).alias("links"))
        .filter("links > 0")
    )
    true_count = F.col("links")
    found_count = F.zeroifnull("linked_nodes")
    audit_df = ground_truth.join(_count_edges(edges), "node", "left")
    recalls = audit_df.agg(
        F.sum(found_count) / F.sum(true_count), F.avg(found_count / true_count)
    ).first()
    return (1.0, 1.0) if recalls[0] is None else tuple(recalls)
