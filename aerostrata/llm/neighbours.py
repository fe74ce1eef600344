"""Approximate maximum inner product search using low-dimensional random projections.

Implements SRS (Sun et al., "Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index"). Under Gaussian projections, the ratio of projected to true
squared distance is chi-square distributed. Candidates are therefore verified in order of projected
distance, until any row as close as the k-th best would have been found with high probability.

Candidates are hash-partitioned into shards of bounded size, each with its own kd-tree, and queries
into blocks. Each task searches one (shard, block) pair, and Spark merges the per-shard results.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.llm.tables import materialize_with_metric
from aerostrata.llm.vectors import to_matrix, l2_normalize, valid_vector

_LEAF_ROWS = 64
_MIN_QUERIES = 256
# Keeps rounding error from ending a search before all duplicates of the k-th best row are seen.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    confidence: float = 0.98,
    num_projections: int = 12,
    shard_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the inner product in double precision. Ties are broken by the smaller id, and a
    query's own id is excluded. Each true neighbour is found with probability at least `confidence`;
    a confidence of 1 runs an exhaustive search.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Only vectors of equal length are compared. Rows are deduplicated, and a
    query id with several vectors gets the top results across all of them. Empty input gives an
    empty result.
    """
    if k < 1 or num_projections < 1 or not 0 < confidence <= 1:
        raise ValueError(
            "k and projections must be at least 1, and confidence in (0, 1]"
        )
    candidate_shards, num_shards = _hash_partition(candidates, "shard", shard_rows)
    # Candidates are shuffled once per block, so use small blocks only when there are few tasks.
    block_rows = min(_MIN_QUERIES * num_shards, shard_rows)
    query_blocks, num_blocks = _hash_partition(queries, "block", block_rows)
    stop_ratio = chi_square_quantile(confidence, num_projections)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if shard.num_rows and block.num_rows:
            index = _ShardIndex(
                shard["vec_id"].to_numpy(),
                to_matrix(shard["vector"]),
                num_projections,
                seed,
            )
            for query_id, query in zip(
                block["vec_id"].to_numpy(), to_matrix(block["vector"])
            ):
                ids, scores = index.best(query, query_id, k, stop_ratio)
                results.append((query_id.repeat(len(ids)), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    group_keys = ["length", "shard", "block"]
    shard_results = (
        candidate_shards.withColumn("block", _explode_partition_ids(num_blocks))
        .groupBy(group_keys)
        .cogroup(
            query_blocks.withColumn(
                "shard", _explode_partition_ids(num_shards)
            ).groupBy(group_keys)
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = shard_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def recall(
    results: DataFrame, queries: DataFrame, candidates: DataFrame, k: int
) -> float:
    """Return recall@k of `results` against an exact search for `queries`, which may be a sample."""
    exact = nearest_neighbours(queries, candidates, k, confidence=1)
    hits = results.select("query_id", "vec_id").distinct().withColumn("hit", F.lit(1))
    hit_rate = F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))
    return exact.join(hits, ["query_id", "vec_id"], "left").agg(hit_rate).first()[0]


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""
    if probability == 1:
        return math.inf

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + i for i in range(math.ceil(value) + 60))
        log_half = math.log(value / 2)
        return sum(
            math.exp(p * log_half - value / 2 - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A balanced kd-tree, stored as its leaves and their bounding boxes."""

    def __init__(self, points: np.ndarray):
        leaves = [np.arange(len(points))]
        while len(leaves[0]) > _LEAF_ROWS:
            leaves = [half for rows in leaves for half in self._halves(points, rows)]
        self._low = np.array([points[rows].min(axis=0) for rows in leaves])
        self._high = np.array([points[rows].max(axis=0) for rows in leaves])
        # Leaves that are one row short are padded with -1.
        self._rows = np.full((len(leaves), len(leaves[0])), -1)
        for leaf, rows in zip(self._rows, leaves):
            leaf[: len(rows)] = rows
        self._points = points[self._rows]

    @staticmethod
    def _halves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        split_axis = points[rows].var(axis=0).argmax()
        return np.array_split(rows[points[rows, split_axis].argsort()], 2)

    def outwards(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield all rows in growing batches, nearest batch first, with each one's squared radius.

        A leaf is scanned only once its bounding box could intersect the next search radius.
        """
        gaps = np.maximum(np.maximum(self._low - query, query - self._high), 0)
        box_sq_dists = np.einsum("ij,ij->i", gaps, gaps)
        unvisited = box_sq_dists.argsort()
        rows = np.empty(0, np.int64)
        sq_dists = np.empty(0)
        for batch_idx in count():
            size = 4 * _LEAF_ROWS << batch_idx
            while True:
                sq_radius = (
                    np.partition(sq_dists, size)[size] if len(rows) > size else math.inf
                )
                num_leaves = min(
                    np.searchsorted(box_sq_dists[unvisited], sq_radius, "right"),
                    size // 4,
                )
                if not num_leaves:
                    break
                leaves = unvisited[:num_leaves]
                unvisited = unvisited[num_leaves:]
                offsets = self._points[leaves] - query
                is_valid = self._rows[leaves] >= 0
                rows = np.append(rows, self._rows[leaves][is_valid])
                sq_dists = np.append(
                    sq_dists, np.einsum("ijk,ijk->ij", offsets, offsets)[is_valid]
                )
            in_radius = sq_dists <= sq_radius
            yield rows[in_radius], sq_radius
            if sq_radius == math.inf:
                return
            rows = rows[~in_radius]
            sq_dists = sq_dists[~in_radius]


class _ShardIndex:
    """The search index for one shard.

    An extra coordinate maps the vectors onto a sphere, where the nearest neighbour has the
    largest inner product.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, num_projections: int, seed: int
    ):
        self._ids, self._vectors = ids, vectors
        norms = np.hypot.reduce(np.abs(vectors), axis=1)
        self._radius = norms.max()
        extra_coord = np.sqrt(1 - (norms / self._radius) ** 2)
        self._axes = np.random.default_rng(seed).normal(
            size=(vectors.shape[1] + 1, num_projections)
        )
        self._tree = KdTree(
            np.column_stack([vectors / self._radius, extra_coord]) @ self._axes
        )
        # A float32 prefilter prunes most rows; `_rough_error` bounds its rounding error.
        self._rough = (vectors / self._radius).astype(np.float32)
        self._rough_error = (vectors.shape[1] + 4) * np.finfo(np.float32).eps

    def best(
        self, query: np.ndarray, query_id: int, k: int, stop_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` rows verified before early termination."""
        unit_query = l2_normalize(query[None])[0]
        max_score = self._radius * math.hypot(*query)
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        kth_cosine = -math.inf
        for rows, sq_radius in self._tree.outwards(unit_query @ self._axes[:-1]):
            approx_cosines = self._rough.take(rows, axis=0) @ unit_query.astype(
                np.float32
            )
            rows = rows[~(approx_cosines < kth_cosine - self._rough_error)]
            rows = rows[self._ids[rows] != query_id]
            # Unlike matmul, einsum gives identical rows identical scores regardless of position.
            scores = np.append(scores, np.einsum("ij,j->i", self._vectors[rows], query))
            ids = np.append(ids, self._ids[rows])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            if len(ids) == k:
                kth_cosine = scores[-1] / max_score
                if sq_radius > stop_ratio * (2 - 2 * kth_cosine + _ROUNDING_TOLERANCE):
                    break
        return ids, scores


def _hash_partition(
    vectors: DataFrame, partition_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with `length` and a partition id, plus the partition count."""
    valid = (
        vectors.select(F.col("vec_id").cast("long"), valid_vector()).dropna().distinct()
    )
    valid, num_rows = materialize_with_metric(valid, "vectors", F.count("*"))
    num_partitions = num_rows // target_rows + 1
    partition_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_partitions)).cast(
        "int"
    )
    return (
        valid.withColumns(
            {"length": F.array_size("vector"), partition_col: partition_id}
        ),
        num_partitions,
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
