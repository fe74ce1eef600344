"""A flat, robust-pruned search graph over the unit vectors of one shard.

Implements the Vamana graph from Subramanya et al., "DiskANN", with batched searches. A graph is a
matrix with one row of neighbours per node, padded with -1. Distance is 1 - cosine similarity.
"""

import numpy as np

from aerostrata.llm.vectors import l2_normalize

# An edge is pruned if a selected neighbour is closer to its target by this factor.
_ALPHA = 1.2
_MEDOIDS = 16
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 2**13


def cluster_centres(
    points: np.ndarray, num_clusters: int, num_iterations: int = 4
) -> np.ndarray:
    """Run spherical k-means initialised from the first points; `points` must be in random order."""
    centres = points[:num_clusters].astype(np.float64)
    for _ in range(num_iterations):
        assignments = np.concatenate(
            [
                (batch @ centres.T).argmax(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        # An empty cluster keeps its current centre.
        sums = centres * 1e-6
        np.add.at(sums, assignments, points)
        centres = l2_normalize(sums)
    return centres


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the search entry points: the nodes nearest to a few cluster centres."""
    return np.unique((points @ cluster_centres(points, _MEDOIDS).T).argmax(axis=0))


def build(points: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Build the graph in batches of doubling size; a second pass links points within each batch."""
    points = points.astype(np.float32)
    graph = np.full((len(points), degree), -1, np.int32)
    entry_points = find_medoids(points)
    all_nodes = np.arange(len(points))
    insert_batches = np.split(
        all_nodes, 2 ** np.arange(4, (len(points) - 1).bit_length())
    )
    for batch in [*insert_batches, all_nodes]:
        for nodes in _split_into_batches(batch):
            candidates = _greedy_search(
                points, graph, entry_points, points[nodes], beam_width
            )
            graph[nodes] = _robust_prune(
                points, nodes, np.hstack([candidates, graph[nodes]]), degree
            )
        _add_back_edges(points, graph, batch)
    return graph


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    min_similarity: float,
    beam_width: int,
) -> np.ndarray:
    """Return a points-by-queries mask of visited points with cosine of at least `min_similarity`.

    A greedy search from the medoids finds each query's neighbourhood. The search then expands
    along the incoming and outgoing edges of every node within twice the distance threshold.
    """
    entry_points = find_medoids(points)
    points_f32 = points.astype(np.float32)
    sources, slots = np.nonzero(graph >= 0)
    sources, targets = np.append(sources, graph[sources, slots]), np.append(
        graph[sources, slots], sources
    )
    matches = np.zeros((len(points), len(queries)), bool)
    for query_ids in _split_into_batches(np.arange(len(queries))):
        candidates = _greedy_search(
            points_f32,
            graph,
            entry_points,
            queries[query_ids].astype(np.float32),
            beam_width,
        )
        frontier = np.zeros((len(points) + 1, _QUERY_BATCH_SIZE), bool)
        frontier[candidates, np.arange(len(query_ids))[:, None]] = True
        frontier = visited = frontier[:-1]
        while frontier.any():
            to_expand = np.zeros_like(frontier)
            for pairs in _split_into_batches(
                np.flatnonzero(frontier), _PAIR_BATCH_SIZE
            ):
                node, query = np.divmod(pairs, _QUERY_BATCH_SIZE)
                cosine = np.einsum("ij,ij->i", points[node], queries[query_ids[query]])
                matches[node, query_ids[query]] = cosine >= min_similarity
                to_expand[node, query] = 1 - cosine <= 2 * (1 - min_similarity)
            frontier = _propagate_one_hop(to_expand, sources, targets) & ~visited
            visited = visited | frontier
    return matches


def _split_into_batches(
    rows: np.ndarray, batch_size: int = _QUERY_BATCH_SIZE
) -> list[np.ndarray]:
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _propagate_one_hop(
    flags: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Propagate each node's flags along its edges, bit-packing 64 queries per word."""
    packed = np.packbits(flags, axis=1).view(np.uint64)
    active_edges = packed.any(axis=1)[sources]
    propagated = np.zeros_like(packed)
    np.bitwise_or.at(propagated, targets[active_edges], packed[sources[active_edges]])
    return np.unpackbits(propagated.view(np.uint8), axis=1).view(bool)


def _distances(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return cosine distances from each query to its row of nodes, with infinity for padding."""
    cosine = (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    return np.where(nodes < 0, np.float32(np.inf), np.maximum(1 - cosine, 0))


def _greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the `beam_width` nearest nodes found per query, once all of them are expanded."""
    beam = np.full((len(queries), beam_width), -1, np.int32)
    beam_distances = np.full(beam.shape, np.inf, np.float32)
    visited = np.zeros((len(queries), len(points) + 1), bool)
    expanded = visited.copy()
    expanded[:, -1] = True
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    while len(active):
        candidates = np.where(visited[active[:, None], candidates], -1, candidates)
        visited[active[:, None], candidates] = True
        distances = np.hstack(
            [beam_distances[active], _distances(points, candidates, queries[active])]
        )
        order = distances.argsort(axis=1)[:, :beam_width]
        beam_distances[active] = np.take_along_axis(distances, order, axis=1)
        beam[active] = np.take_along_axis(
            np.hstack([beam[active], candidates]), order, axis=1
        )
        unexpanded = ~expanded[active[:, None], beam[active]]
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = beam[active, unexpanded[has_unexpanded].argmax(axis=1)]
        expanded[active, nearest] = True
        candidates = graph[nearest]
    return beam


def _robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select the nearest candidates that are not occluded by an already selected neighbour.

    Candidates closer to the node than to any selected neighbour take priority. Otherwise the nodes
    of a dense cluster would only link to each other, and a search could never leave the cluster.
    """
    candidates = np.where(candidates == nodes[:, None], -1, candidates)
    distance = _distances(points, candidates, points[nodes])
    vectors = points.take(candidates, axis=0)
    pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)
    distance_to_selected = np.full(distance.shape, np.inf, np.float32)
    selected = np.empty((len(nodes), degree), np.int32)
    rows = np.arange(len(nodes))
    for slot in range(degree):
        fallback_cost = np.where(
            _ALPHA**2 * distance_to_selected > distance, distance + 2, np.inf
        )
        cost = np.where(distance_to_selected > distance, distance, fallback_cost)
        best = cost.argmin(axis=1)
        selected[:, slot] = np.where(
            cost[rows, best] < np.inf, candidates[rows, best], -1
        )
        distance_to_selected = np.minimum(
            distance_to_selected, pairwise_distances[rows, best]
        )
        distance_to_selected[candidates == selected[:, slot, None]] = 0
    return selected


def _add_back_edges(points: np.ndarray, graph: np.ndarray, sources: np.ndarray) -> None:
    """Add reverse edges and re-prune, preferring the sources that rank each target highest."""
    degree = graph.shape[1]
    slots, rows = np.nonzero(graph[sources].T >= 0)
    targets = graph[sources[rows], slots]
    order = targets.argsort(kind="stable")
    nodes, group_starts, node_indices = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    rank = np.arange(len(order)) - group_starts[node_indices]
    candidates = np.full((len(nodes), degree), -1, np.int32)
    within_degree = rank < degree
    candidates[node_indices[within_degree], rank[within_degree]] = sources[
        rows[order][within_degree]
    ]
    for batch, batch_candidates in zip(
        _split_into_batches(nodes), _split_into_batches(candidates)
    ):
        graph[batch] = _robust_prune(
            points, batch, np.hstack([graph[batch], batch_candidates]), degree
        )
