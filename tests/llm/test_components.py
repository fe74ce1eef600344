"""Tests for connected components against a naive relabelling implementation."""

from random import Random

import numpy as np

from aerostrata.llm.components import find_component_roots, union_edges
from tests.llm.corpus import label_connected_components
from tests.support import make_df


def test_union_edges_merges_components_incrementally():
    edges = np.random.default_rng(0).integers(300, size=(240, 2))
    roots = np.arange(300)
    for batch in np.split(edges, 4):
        union_edges(roots, *batch.T)
    assert roots.tolist() == label_connected_components(300, edges.tolist())


def test_root_is_smallest_node_for_chains_stars_and_self_loops():
    nodes = Random(0).sample(range(60), 60)
    edges = [
        *zip(nodes[:20], nodes[1:21]),
        *((nodes[30], leaf) for leaf in nodes[31:55]),
    ]
    edges += [(nodes[58], nodes[58]), *edges[:3]]
    actual = find_component_roots(make_df("node long, other long", edges)).collect()
    expected = enumerate(label_connected_components(60, edges))
    assert sorted(actual) == [(node, root) for node, root in expected if node != root]
