"""Burkhard-Keller tree over 64-bit fingerprints, stored as two flat arrays that fit in one row."""

from typing import NamedTuple

import numpy as np

NUM_DISTANCES = 65
PROBE_BATCH_SIZE = 256


class BKTree(NamedTuple):
    """Array-backed BK-tree. ``nodes`` holds the fingerprints, with the root at index 0.

    ``edges[i]`` links node ``i + 1`` to its parent, encoded as the parent index times 65 plus the
    Hamming distance to that parent. Edges are sorted ascending, so a node's children within a
    distance range are contiguous in both arrays.
    """

    nodes: np.ndarray
    edges: np.ndarray


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_tree(fingerprints: np.ndarray) -> BKTree:
    """Build a BK-tree level by level from a non-empty array of fingerprints."""
    nodes, pending = np.split(np.unique(fingerprints), [1])
    edges = np.empty(0, np.int64)
    parents = np.zeros(len(pending), np.int64)
    while len(pending):
        edge_keys = parents * NUM_DISTANCES + hamming(pending, nodes[parents])
        new_edges, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents = np.delete(len(nodes) + inverse, first_idx)
        nodes = np.append(nodes, pending[first_idx])
        edges = np.append(edges, new_edges)
        pending = np.delete(pending, first_idx)
    return BKTree(nodes, edges)


def search_tree(
    tree: BKTree, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (probe, node) pairs within Hamming distance ``radius``, as two aligned arrays.

    By the triangle inequality, a probe at distance d from a node can only match in the subtrees
    under edges d - radius to d + radius, so all other subtrees are pruned.
    """
    matches = [np.empty((2, 0), np.int64)]
    for batch_start in range(0, len(probes), PROBE_BATCH_SIZE):
        active = probes[batch_start : batch_start + PROBE_BATCH_SIZE]
        node_idx = np.zeros(len(active), np.int64)
        while len(active):
            distance = hamming(active, tree.nodes[node_idx])
            is_match = distance <= radius
            matches.append(np.stack([active[is_match], tree.nodes[node_idx[is_match]]]))

            start_keys = node_idx * NUM_DISTANCES + np.maximum(distance - radius, 0)
            stop_keys = node_idx * NUM_DISTANCES + np.minimum(
                distance + radius + 1, NUM_DISTANCES
            )
            stops = np.searchsorted(tree.edges, stop_keys)
            child_counts = stops - np.searchsorted(tree.edges, start_keys)
            active = np.repeat(active, child_counts)
            node_idx = (
                np.arange(len(active))
                + np.repeat(stops - np.cumsum(child_counts), child_counts)
                + 1
            )
    matched_probes, matched_nodes = np.concatenate(matches, axis=1)
    return matched_probes, matched_nodes
