"""Batched construction and search of one shard's graph, based on Subramanya et al., "DiskANN" (NeurIPS 2019).

Similarity is the inner product, so edges favour the high-norm vectors that appear in most results. Pruning needs a
true metric and uses the distance between normalized vectors. For unit vectors the two agree. ``edges`` has one row
of out-neighbours per point, padded with the number of points as a sentinel.
"""

from typing import NamedTuple

import numpy as np

_EXPANDED_PER_STEP = 4
_MAX_BATCH_ELEMENTS = 2**14


class GraphParams(NamedTuple):
    """Graph construction parameters: maximum out-degree, search beam width and pruning relaxation factor."""

    degree: int = 32
    beam: int = 64
    alpha: float = 1.2


def scale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to a median magnitude of 1 as float32, clipping magnitudes to avoid overflow and underflow."""
    magnitudes = np.abs(vectors).max(axis=1, keepdims=True)
    return (
        vectors / magnitudes * np.clip(magnitudes / np.median(magnitudes), 1e-9, 1e9)
    ).astype(np.float32)


def build_graph(points: np.ndarray, params: GraphParams) -> np.ndarray:
    """Insert points in batches of doubling size, then relink each in the full graph. Points must be in random order."""
    num_points = len(points)
    edges = np.full((num_points, params.degree), num_points, np.int32)
    num_inserted = 1
    while num_inserted < num_points:
        _link_nodes(
            points,
            edges,
            np.arange(num_inserted, min(2 * num_inserted, num_points)),
            num_inserted,
            params,
        )
        num_inserted *= 2
    _link_nodes(points, edges, np.arange(num_points), num_points, params)
    return edges


def search_graph(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest points visited for each query, padded like ``edges``."""
    query_batches = (queries[chunk] for chunk in _batch_slices(len(queries), points))
    return np.concatenate(
        [
            _beam_search(points, edges, batch, beam_width, len(points))[0]
            for batch in query_batches
        ]
    )


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those ``alpha`` times closer to it than to the node."""
    num_points = len(points)
    rows = np.arange(len(nodes))
    vectors = points.take(candidates, axis=0, mode="clip")
    is_valid = (candidates < num_points) & (candidates != nodes[:, None])
    similarity = np.where(is_valid, _dot_products(vectors, points[nodes]), -np.inf)
    # For unit vectors, 1 minus the inner product is half the squared Euclidean distance.
    unit_vectors = _l2_normalize(vectors)
    node_distances = 1 - _dot_products(unit_vectors, _l2_normalize(points[nodes]))
    neighbours = np.full((len(nodes), params.degree), num_points, np.int32)
    for column in neighbours.T:
        nearest = similarity.argmax(axis=1)
        column[:] = np.where(
            similarity[rows, nearest] > -np.inf, candidates[rows, nearest], num_points
        )
        is_occluded = (
            params.alpha**2
            * (1 - _dot_products(unit_vectors, unit_vectors[rows, nearest]))
            <= node_distances
        )
        similarity[is_occluded | (candidates == column[:, None])] = -np.inf
    return neighbours


def _link_nodes(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    num_inserted: int,
    params: GraphParams,
) -> None:
    """Search for each node and prune the search path into its out-edges, then add and prune the reverse edges."""
    for chunk in (nodes[chunk] for chunk in _batch_slices(len(nodes), points)):
        search_paths = _beam_search(
            points, edges, points[chunk], params.beam, num_inserted
        )[1]
        edges[chunk] = robust_prune(
            points, chunk, np.hstack([search_paths, edges[chunk]]), params
        )
    order = np.argsort(edges[nodes], axis=None, kind="stable")[
        : np.count_nonzero(edges[nodes] < len(points))
    ]
    targets = edges[nodes].ravel()[order]
    sources = nodes[order // params.degree]
    pass_ids, columns = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), 2 * params.degree
    )
    for pass_mask in (pass_ids == pass_id for pass_id in np.unique(pass_ids)):
        unique_targets, rows = np.unique(targets[pass_mask], return_inverse=True)
        reverse_edges = np.full(
            (len(unique_targets), 2 * params.degree), len(points), np.int32
        )
        reverse_edges[rows, columns[pass_mask]] = sources[pass_mask]
        for chunk in _batch_slices(len(unique_targets), points):
            edges[unique_targets[chunk]] = robust_prune(
                points,
                unique_targets[chunk],
                np.hstack([edges[unique_targets[chunk]], reverse_edges[chunk]]),
                params,
            )


def _beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    num_inserted: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Seed each beam with the first points, then expand its nearest unexpanded entries until none remain.

    Returns the beams and the search paths of expanded points. Each entry packs the similarity, point index and an
    expanded flag into one integer, so a plain sort keeps the beam in order.
    """
    num_points = len(points)
    active = np.arange(len(queries))
    visited = np.zeros((len(queries), num_points + 1), bool)
    visited[:, num_points] = True
    sentinel = np.int64(0x7FFFFFFF << 32 | num_points << 1 | 1)
    beams = np.full((len(queries), beam_width), sentinel)
    search_paths = []
    candidates = np.tile(np.arange(min(beam_width, num_inserted)), (len(queries), 1))
    while len(active):
        candidates.sort(axis=1)
        is_new = ~visited[active[:, None], candidates] & (
            np.diff(candidates, prepend=-1) > 0
        )
        visited[active[:, None], candidates] = True
        similarity = _dot_products(
            points.take(candidates, axis=0, mode="clip"), queries[active]
        )
        entries = np.where(
            is_new, _to_sortable_ints(-similarity) << 32 | candidates << 1, sentinel
        )
        beams[active] = np.sort(np.hstack([beams[active], entries]))[:, :beam_width]

        active = active[(beams[active] & 1 == 0).any(axis=1)]
        to_expand = (
            active[:, None],
            np.argsort(beams[active] & 1 == 1, kind="stable")[:, :_EXPANDED_PER_STEP],
        )
        expanded = (beams[to_expand] & 0xFFFFFFFF) >> 1
        beams[to_expand] |= 1
        search_paths.append(np.full((len(queries), expanded.shape[1]), num_points))
        search_paths[-1][active] = expanded
        candidates = edges.take(expanded, axis=0, mode="clip").reshape(
            len(active), expanded.shape[1] * edges.shape[1]
        )
    return (beams & 0xFFFFFFFF) >> 1, np.hstack(search_paths)


def _dot_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute the dot product of each query with every vector in the corresponding row of ``vectors``."""
    return (vectors @ queries[:, :, None])[:, :, 0]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("...d,...d", vectors, vectors))[..., None]


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Map float32 values to integers in the 32-bit range, preserving sort order."""
    bits = values.view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64)


def _batch_slices(num_rows: int, points: np.ndarray) -> list[slice]:
    batch_size = max(_MAX_BATCH_ELEMENTS // max(points.shape[1], 64), 1)
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]
