"""Tests for near-duplicate embedding detection against brute-force cosine similarity."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostrata.llm import embedding_dedup, queries
from aerostrata.llm.embedding_dedup import GraphSettings, find_near_duplicate_vectors
from aerostrata.llm.proximity_graph import build, range_search
from aerostrata.llm.vectors import l2_normalize
from tests.llm.corpus import write_corpus, label_connected_components, vectors
from tests.llm.test_neighbours import INVALID_VECTORS
from tests.support import to_multiset


def generate_near_duplicate_vectors(num_pairs: int, cluster_size: int) -> np.ndarray:
    """Generate vector pairs near the similarity threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(num_pairs)
    originals = l2_normalize(rng.normal(size=(num_pairs, 32)))
    perturbed = originals + l2_normalize(
        rng.normal(size=originals.shape)
    ) * rng.uniform(0.1, 0.4, (num_pairs, 1))
    dense_cluster = originals[0] + 0.02 * rng.normal(size=(cluster_size, 32))
    points = np.vstack(
        [originals, 3 * perturbed, dense_cluster, originals[:20], originals[:5]]
    )
    return rng.permutation(points).astype(np.float32).astype(float)


def brute_force_adjacency(points: np.ndarray) -> np.ndarray:
    unit_vectors = l2_normalize(points)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(points), dtype=bool)


@pytest.mark.parametrize("size", [1, 2, 17, 1500])
def test_range_search_has_high_recall_and_no_false_positives(size):
    points = l2_normalize(generate_near_duplicate_vectors(600, 300))[:size]
    graph = build(points, 16, 24)
    assert all(
        len(set(row[row >= 0]) - {node}) == sum(row >= 0)
        for node, row in enumerate(graph)
    )
    actual = range_search(points, graph, points, 0.95, 24)
    expected = points @ points.T >= 0.95
    assert not (actual & ~expected).any()
    assert ((actual | actual.T) == expected).all(axis=1).mean() >= 0.99


def test_counts_each_edge_exactly_once_when_cluster_exceeds_shard_size():
    points = generate_near_duplicate_vectors(150, 260)
    settings = GraphSettings(overlap=4, shard_rows=200)
    result_df = find_near_duplicate_vectors(
        vectors(enumerate(points.tolist())), 0.95, settings
    )
    adjacency = brute_force_adjacency(points)
    roots = label_connected_components(len(points), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root, 1)
        for vec_id, root in enumerate(roots)
    ]
    assert sorted(result_df.collect()) == expected


def test_audit_widens_search_when_recall_is_below_target():
    points = np.unique(generate_near_duplicate_vectors(250, 0), axis=0)
    vectors_df = vectors(enumerate(points.tolist()))
    expected_edge_count = brute_force_adjacency(points).sum()
    narrow_settings = GraphSettings(
        overlap=1, shard_rows=40, sample_rows=64, least_recall=0
    )
    results = [
        find_near_duplicate_vectors(vectors_df, settings=settings).collect()
        for settings in (narrow_settings, replace(narrow_settings, least_recall=0.98))
    ]
    recalls = [
        sum(row.n_links for row in rows) / expected_edge_count for rows in results
    ]
    assert recalls[0] < 0.98 <= recalls[1] <= 1
    assert [rows[0].audited_recall for rows in results] == pytest.approx(recalls)


def test_keeps_edge_found_only_in_later_cluster(monkeypatch):
    original_search = embedding_dedup._searched

    def assign_two_clusters(nodes_df, *_):
        return nodes_df.withColumn("clusters", F.expr("array(0L, 1L)"))

    def search_second_cluster_only(members_df, *args):
        return original_search(members_df.filter("cluster = 1"), *args)

    monkeypatch.setattr(embedding_dedup, "_with_clusters", assign_two_clusters)
    monkeypatch.setattr(embedding_dedup, "_searched", search_second_cluster_only)
    vectors_df = vectors([(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])])
    result_df = find_near_duplicate_vectors(
        vectors_df, settings=GraphSettings(least_recall=0)
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 1, True, 1),
        (2, 1, 1, False, 1),
        (3, 0, 3, True, 1),
    ]


def test_audit_detects_missed_pairs_despite_dense_cluster(monkeypatch):
    def split_pairs_on_first_attempt(nodes_df, _, settings):
        cluster_expr = f"if(first_id < 20 AND {settings.overlap} = 1, first_id, 20)"
        return nodes_df.withColumn("clusters", F.array(F.expr(cluster_expr)))

    monkeypatch.setattr(embedding_dedup, "_with_clusters", split_pairs_on_first_attempt)
    points = np.repeat(np.eye(11), [2] * 10 + [20], axis=0)
    points += 0.01 * np.random.default_rng(0).normal(size=points.shape)
    vectors_df = vectors(enumerate(points.tolist()))
    result_df = find_near_duplicate_vectors(
        vectors_df, settings=GraphSettings(overlap=1)
    )
    assert [row.n_links for row in sorted(result_df.collect())] == [1] * 20 + [19] * 20


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark, tmp_path):
    rows = [
        *enumerate(INVALID_VECTORS),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (None, [3e30, 1e29]),
    ]
    rows += [(11, [1.0, 0.0, 0.0]), (None, None), (12, [0.0, 0.0])]
    corpus_dir = write_corpus(tmp_path, "embeddings", vectors(rows))
    result_df = queries.embedding_near_dedup(spark, corpus_dir)
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(INVALID_VECTORS)), 11, 12]
    ]
    expected += [(10, 2, 10, True)] * 2 + [(None, 2, 10, False), (None, 0, None, False)]
    assert to_multiset(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows():
    assert find_near_duplicate_vectors(vectors([])).isEmpty()
