"""Burkhard-Keller trees over 64-bit values under Hamming distance, vectorized across many trees.

A forest is stored as two parallel arrays: the `values` and their parent indices, with -1 for a root. A
node has at most one child per distance, and that child's entire subtree lies at that distance from the node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_NUM_DISTANCES = 65
# Maximum node visits per step, to bound memory usage during a search.
_VISITS_PER_STEP = 2**15


def build_bk_trees(values: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Insert each value under its root in `roots`, level by level, and return the parent indices."""
    parents = np.full(len(values), -1)
    pending = np.arange(len(values))
    nodes = roots.astype(np.int64)
    while (is_unplaced := pending != nodes).any():
        pending = pending[is_unplaced]
        nodes = nodes[is_unplaced]
        parents[pending] = nodes
        edges = nodes * _NUM_DISTANCES + _hamming_distance(
            values[pending], values[nodes]
        )
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        nodes = pending[first_indices][inverse]
    return parents


def search(
    values: np.ndarray,
    parents: np.ndarray,
    probes: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe indices, node indices) for matches within `radius`, starting at each probe's root in `roots`.

    By the triangle inequality, a probe at distance d from a node can only match in subtrees whose edge
    distance is between d - radius and d + radius, so all others are pruned.
    """
    children = np.flatnonzero(parents >= 0)
    edges = parents[children] * _NUM_DISTANCES + _hamming_distance(
        values[children], values[parents[children]]
    )
    children = children[np.argsort(edges)]
    edges = np.sort(edges)
    pending = [(np.arange(len(probes)), roots.astype(np.int64))]
    while pending:
        probe_indices, nodes = pending.pop()
        if len(probe_indices) > _VISITS_PER_STEP:
            pending.append((probe_indices[_VISITS_PER_STEP:], nodes[_VISITS_PER_STEP:]))
            probe_indices = probe_indices[:_VISITS_PER_STEP]
            nodes = nodes[:_VISITS_PER_STEP]
        distance = _hamming_distance(probes[probe_indices], values[nodes])
        yield probe_indices[distance <= radius], nodes[distance <= radius]
        low = np.searchsorted(
            edges, nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        high = np.searchsorted(
            edges,
            nodes * _NUM_DISTANCES + np.minimum(distance + radius + 1, _NUM_DISTANCES),
        )
        counts = high - low
        if counts.any():
            edge_indices = np.arange(counts.sum()) + np.repeat(
                high - counts.cumsum(), counts
            )
            pending.append((np.repeat(probe_indices, counts), children[edge_indices]))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left.view(np.uint64) ^ right.view(np.uint64)).astype(
        np.int64
    )
