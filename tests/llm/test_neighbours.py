"""Tests for nearest neighbour search against brute-force inner products."""

import math

import numpy as np
import pytest

from aerostrata.llm import queries
from aerostrata.llm.neighbours import (
    KdTree,
    chi_square_quantile,
    nearest_neighbours,
    recall,
)
from tests.llm.corpus import write_corpus, vectors

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in [(0.95, 1), (0.5, 2), (0.99, 12)]]
    assert actual == pytest.approx([3.841, 1.386, 26.217], abs=1e-3)


def test_kd_tree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(0).normal(size=(3001, 4))
    points[:700] = points[0]
    sq_distances = ((points - 0.5) ** 2).sum(axis=1)
    prev_sq_radius = -1
    seen = []
    for indices, sq_radius in KdTree(points).outwards(np.full(4, 0.5)):
        assert all(prev_sq_radius - 1e-9 < sq_distances[indices]) and all(
            sq_distances[indices] <= sq_radius + 1e-9
        )
        prev_sq_radius = sq_radius
        seen = [*seen, *indices]
    assert sorted(seen) == list(range(3001))


def test_sharded_search_meets_recall_target_with_exact_scores():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4000, 6)) @ rng.normal(size=(6, 32))
    points = (points * rng.uniform(0.7, 1, (4000, 1))).astype(np.float32).astype(float)
    vectors_df = vectors(enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id < 50")
    scores = points[:50] @ points.T
    neighbours_df = nearest_neighbours(queries_df, vectors_df, 10, shard_rows=2500)
    np.fill_diagonal(scores, -math.inf)
    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(50)
        for vec_id in (-scores[query_id]).argsort()[:10]
    }
    results = neighbours_df.collect()
    measured_recall = len(
        expected_pairs & {(row.query_id, row.vec_id) for row in results}
    ) / len(expected_pairs)
    assert len(results) == 500 and measured_recall >= 0.95
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id]) for row in results
    )
    assert recall(neighbours_df, queries_df, vectors_df, 10) == pytest.approx(
        measured_recall
    )


def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark, tmp_path):
    rows = [(vec_id, [1.0, 2.0]) for vec_id in range(400)]
    rows += [(1000 + 20 * i, vector) for i, vector in enumerate(INVALID_VECTORS)]
    rows += [
        (None, [9.0, 9.0]),
        rows[1],
        (2000, [1.0, 0.0, 0.0]),
        (2001, [-2.0, 5.0, 0.0]),
    ]
    corpus_dir = write_corpus(tmp_path, "embeddings", vectors(rows))
    expected = [
        (query_id, rank, vec_id, 5.0)
        for query_id in range(0, 400, 20)
        for rank, vec_id in enumerate(
            [vec_id for vec_id in range(21) if vec_id != query_id][:20], 1
        )
    ]
    actual = sorted(queries.nearest_neighbours(spark, corpus_dir).collect())
    assert actual == [*expected, (2000, 1, 2001, -2.0)]


def test_empty_input_returns_no_rows():
    assert nearest_neighbours(vectors([(1, [1.0])]), vectors([]), 3).isEmpty()
    assert nearest_neighbours(vectors([]), vectors([]), 3).isEmpty()
