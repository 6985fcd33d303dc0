"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are unit vectors in random order. Layer ``l`` holds the first ``n / degree ** l`` of them,
which gives the usual geometric level distribution and makes node 0 the entry point. Each layer is
a matrix of neighbours, padded with -1, and the graph is stored as one flat array of those matrices.
"""

from __future__ import annotations

import numpy as np

from taktline.llm.arrays import group_ids_and_positions

_ROWS_PER_STEP = 256


def build_graph(vectors: np.ndarray, degree: int, ef_construction: int) -> np.ndarray:
    """Build an HNSW graph over the vectors and return its flat neighbour array."""
    shapes = _layer_shapes(len(vectors), degree)
    layers = [
        _build_layer(vectors[:size], degree, max_neighbours, ef_construction)
        for size, max_neighbours in shapes
    ]
    return np.concatenate([layer.ravel() for layer in layers]).astype(np.int32)


def search_graph(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    degree: int,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found per query, nearest first and padded with -1."""
    shapes = _layer_shapes(len(vectors), degree)
    flat_layers = np.split(
        neighbours,
        np.cumsum([size * max_neighbours for size, max_neighbours in shapes]),
    )
    base_layer, *upper_layers = (
        flat_layer.reshape(shape) for flat_layer, shape in zip(flat_layers, shapes)
    )
    entry_points = np.zeros(len(queries), np.intp)
    for layer in reversed(upper_layers):
        entry_points = _beam_search(vectors, layer, queries, entry_points, 1)[:, 0]
    return _beam_search(vectors, base_layer, queries, entry_points, beam_width)


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (node count, max neighbours) for each layer, from the bottom up."""
    shapes = [(n_nodes, 2 * degree)]
    while shapes[-1][0] > degree:
        shapes.append((-(-shapes[-1][0] // degree), degree))
    return shapes


def _build_layer(
    vectors: np.ndarray, degree: int, max_neighbours: int, ef_construction: int
) -> np.ndarray:
    """Build a layer by linking each node bidirectionally to a diverse subset of earlier nodes.

    Shards are small, so a matrix product finds the nearest earlier nodes faster than graph search.
    """
    n = len(vectors)
    out_neighbours = np.full((n, degree), -1)
    for start in range(0, n, _ROWS_PER_STEP):
        nodes = np.arange(start, min(start + _ROWS_PER_STEP, n))
        similarity = vectors[nodes] @ vectors[: nodes[-1] + 1].T
        similarity[:, start:][nodes[:, None] <= nodes] = -np.inf
        candidates = _top_k_indices(similarity, ef_construction)
        selected = _select_diverse_neighbours(
            vectors, candidates, np.take_along_axis(similarity, candidates, 1), degree
        )
        out_neighbours[nodes, : selected.shape[1]] = selected

    # Keep each node's outgoing edges, then fill its remaining slots with reverse edges,
    # starting with the nodes that ranked it highest.
    source, rank = np.nonzero(out_neighbours >= 0)
    target = out_neighbours[source, rank]
    node = np.concatenate([source, target])
    neighbour = np.concatenate([target, source])
    order = np.lexsort((np.concatenate([rank - degree, rank]), node))
    node, slot = group_ids_and_positions(np.bincount(node, minlength=n))
    layer = np.full((n, max_neighbours), -1)
    layer[node[slot < max_neighbours], slot[slot < max_neighbours]] = neighbour[order][
        slot < max_neighbours
    ]
    return layer


def _select_diverse_neighbours(
    vectors: np.ndarray, candidates: np.ndarray, similarity: np.ndarray, degree: int
) -> np.ndarray:
    """Select neighbours, preferring candidates closer to the node than to any already selected."""
    pairwise_similarity = vectors[candidates] @ vectors[candidates].transpose(0, 2, 1)
    is_pruned = np.isinf(similarity)
    for i in range(candidates.shape[1] - 1):
        remaining = slice(i + 1, None)
        is_dominated = pairwise_similarity[:, i, remaining] > similarity[:, remaining]
        is_pruned[:, remaining] |= is_dominated & ~is_pruned[:, i, None]
    order = np.argsort(is_pruned, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(np.where(np.isinf(similarity), -1, candidates), order, 1)


def _beam_search(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Search for all queries at once, expanding each beam's nearest open node until none remain."""
    rows = np.arange(len(queries))
    beam = np.full((len(queries), beam_width), -1)
    similarity = np.full(beam.shape, -np.inf, vectors.dtype)
    beam[:, 0], similarity[:, 0] = entry_points, np.einsum(
        "qd,qd->q", vectors[entry_points], queries
    )
    is_open = beam >= 0
    # The extra last column is a sentinel for the -1 padding, marked visited so that it is skipped.
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = visited[rows, entry_points] = True
    while len(rows := rows[is_open[rows].any(axis=1)]):
        beam_pos = is_open[rows].argmax(axis=1)
        is_open[rows, beam_pos] = False
        neighbours = layer[beam[rows, beam_pos]]
        is_new = ~visited[rows[:, None], neighbours]
        visited[rows[:, None], neighbours] = True
        scores = np.where(
            is_new, (vectors[neighbours] @ queries[rows, :, None])[..., 0], -np.inf
        )
        order = np.argsort(
            -np.hstack([similarity[rows], scores]), axis=1, kind="stable"
        )[:, :beam_width]
        neighbours[~is_new] = -1
        for current, new in (
            (beam, neighbours),
            (similarity, scores),
            (is_open, is_new),
        ):
            current[rows] = np.take_along_axis(
                np.hstack([current[rows], new]), order, 1
            )
    return beam


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, highest first."""
    k = min(k, scores.shape[1])
    top_k = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        top_k, np.argsort(-np.take_along_axis(scores, top_k, 1), axis=1), 1
    )
