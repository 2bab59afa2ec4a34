"""Vectorized construction and search of Burkhard-Keller trees (BK-trees) over 64-bit values.

A child is keyed by its Hamming distance to its parent. By the triangle inequality, a value at distance d from a node
can have neighbours only in the subtrees whose key is within the search radius of d.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tagtrail.llm.batches import concat_ranges

ROOT = -1
# An edge is encoded as parent index * EDGES_PER_NODE + distance.
EDGES_PER_NODE = 256
MAX_VISITS_PER_BATCH = 1 << 16


class BKForest(NamedTuple):
    """One BK-tree per group of distinct ``values`` with the same ``mask`` bits, stored as each value's parent edge."""

    mask: int
    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, mask: int, values: np.ndarray) -> BKForest:
        """Insert all values level by level. If several reach the same unused edge, the first becomes the child."""
        _, roots, tree_ids = np.unique(
            values & mask, return_index=True, return_inverse=True
        )
        edges = np.full(len(values), ROOT)
        pending = np.flatnonzero(roots[tree_ids] != np.arange(len(values)))
        nodes = roots[tree_ids[pending]]
        while len(pending):
            candidate_edges = nodes * EDGES_PER_NODE + hamming_distances(
                values[pending], values[nodes]
            )
            new_edges, first_indices, inverse = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edges[pending[first_indices]] = new_edges
            nodes = pending[first_indices][inverse]
            pending, nodes = pending[pending != nodes], nodes[pending != nodes]
        return cls(mask, values, edges)

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe, value) indices for pairs with the same mask bits and within ``radius``."""
        children = np.argsort(self.edges)
        edges = self.edges[children]
        roots = np.flatnonzero(self.edges == ROOT)
        roots = roots[np.argsort(self.values[roots] & self.mask)]
        root_keys = self.values[roots] & self.mask
        tree_ids = np.minimum(
            np.searchsorted(root_keys, probes & self.mask), len(root_keys) - 1
        )
        probe_indices = np.flatnonzero(root_keys[tree_ids] == probes & self.mask)
        stack = [(probe_indices, roots[tree_ids[probe_indices]])]
        while stack:
            probe_indices, nodes = stack.pop()
            distances = hamming_distances(probes[probe_indices], self.values[nodes])
            yield probe_indices[distances <= radius], nodes[distances <= radius]
            starts = np.searchsorted(
                edges, nodes * EDGES_PER_NODE + np.maximum(distances - radius, 0)
            )
            counts = (
                np.searchsorted(
                    edges, nodes * EDGES_PER_NODE + distances + radius, "right"
                )
                - starts
            )
            probe_indices = np.repeat(probe_indices, counts)
            nodes = children[concat_ranges(starts, counts)]
            for start in range(0, len(nodes), MAX_VISITS_PER_BATCH):
                stack.append(
                    (
                        probe_indices[start : start + MAX_VISITS_PER_BATCH],
                        nodes[start : start + MAX_VISITS_PER_BATCH],
                    )
                )

    def spanning_links(
        self, probes: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (value, component root) pairs with the same connected components as the matches from ``search``.

        Union-find reduces the matches to fewer pairs than there are distinct values.
        """
        unique_values, inverse = np.unique(
            np.concatenate([probes, self.values]), return_inverse=True
        )
        parents = np.arange(len(unique_values))
        for probe_indices, nodes in self.search(probes, radius):
            left = inverse[probe_indices]
            right = inverse[len(probes) + nodes]
            while (is_disjoint := parents[left] != parents[right]).any():
                left = parents[left[is_disjoint]]
                right = parents[right[is_disjoint]]
                np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
                while ((grandparents := parents[parents]) != parents).any():
                    parents = grandparents
        non_roots = np.flatnonzero(parents != np.arange(len(unique_values)))
        return unique_values[non_roots], unique_values[parents[non_roots]]


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
