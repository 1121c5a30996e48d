"""A Burkhard-Keller tree of 64-bit fingerprints, stored as three arrays so that it fits in a DataFrame row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from topictide.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """A BK-tree rooted at node 0. Edge ``parent * 65 + d`` leads to the subtree at Hamming distance d from parent."""

    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> BKTree:
        """Bulk-load the tree level by level. When several values share an edge, the first becomes the child."""
        pending = np.arange(1, len(values))
        parents = np.zeros_like(pending)
        edges = [pending[:0]]
        children = [pending[:0]]
        while len(pending):
            edge_keys = parents * NUM_DISTANCES + _hamming_distance(
                values[pending], values[parents]
            )
            new_edges, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_indices])
            parents = pending[first_indices][edge_indices]
            pending, parents = pending[pending != parents], parents[pending != parents]
        order = np.argsort(np.concatenate(edges))
        return cls(
            values, np.concatenate(edges)[order], np.concatenate(children)[order]
        )

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, value) pairs within Hamming distance ``radius``, as two parallel arrays.

        By the triangle inequality, a query at distance d from a node need only follow edges d - radius to d + radius.
        """
        nodes = np.zeros(len(queries), np.int64)
        matches = [(queries[:0], queries[:0])]
        while len(queries):
            distances = _hamming_distance(queries, self.values[nodes])
            is_match = distances <= radius
            matches.append((queries[is_match], self.values[nodes[is_match]]))
            start = np.searchsorted(
                self.edges, nodes * NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                nodes * NUM_DISTANCES
                + np.minimum(distances + radius + 1, NUM_DISTANCES),
            )
            offsets = lengths_to_offsets(end - start)
            indices = offsets_to_segment_ids(offsets)
            queries = queries[indices]
            nodes = self.children[
                np.arange(len(indices)) + (start - offsets[:-1])[indices]
            ]
        return tuple(map(np.concatenate, zip(*matches)))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
