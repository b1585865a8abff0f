"""BK-trees over 64-bit fingerprints, with build and search vectorised across many trees.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query
at distance d from a node only needs to follow the edges from d - radius to d + radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from earnmark.llm.arrays import run_start_mask, offsets_to_segment_ids, concat_ranges

# Edge keys are parent * _MAX_EDGES + distance, which leaves room for distances 0 to 64.
_MAX_EDGES = 128

# Maximum number of (query, node) pairs compared in one batch.
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Forest:
    """BK-trees in flat arrays. Tree t is ``nodes[offsets[t]:offsets[t + 1]]``, root first.

    ``parents`` holds each node's parent index within its tree, or -1 for a root. ``distances``
    holds the Hamming distance to that parent.
    """

    nodes: np.ndarray
    offsets: np.ndarray
    parents: np.ndarray
    distances: np.ndarray

    @classmethod
    def grow(cls, nodes: np.ndarray, offsets: np.ndarray) -> "Forest":
        """Build all trees level by level, inserting each tree's fingerprints in input order."""
        roots = offsets[offsets_to_segment_ids(offsets)]
        parents = roots - 1
        distances = np.zeros(len(nodes), np.int8)
        pending = np.flatnonzero(np.arange(len(nodes)) != roots)
        cursors = roots[pending]
        while len(pending):
            edges = cursors * _MAX_EDGES + hamming_distance(
                nodes[pending], nodes[cursors]
            )
            order = np.argsort(edges, kind="stable")
            pending, edges = pending[order], edges[order]
            is_child = run_start_mask(edges)
            children = pending[is_child]
            parents[children], distances[children] = np.divmod(
                edges[is_child], _MAX_EDGES
            )
            pending = pending[~is_child]
            cursors = children[np.cumsum(is_child) - 1][~is_child]
        return cls(nodes, offsets, (parents - roots).astype(np.int32), distances)

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and node indices within ``radius``, searching one tree per query."""
        children = np.flatnonzero(self.parents >= 0)
        parents = (self.offsets[offsets_to_segment_ids(self.offsets)] + self.parents)[
            children
        ]
        edges = parents * _MAX_EDGES + self.distances[children]
        order = np.argsort(edges)
        children, edges = children[order], edges[order]
        stack = [(np.arange(len(queries)), self.offsets[tree_ids])]
        while stack:
            query_ids, node_ids = stack.pop()
            if len(query_ids) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(query_ids, 2), np.array_split(node_ids, 2))
                continue
            distance = hamming_distance(queries[query_ids], self.nodes[node_ids])
            yield query_ids[distance <= radius], node_ids[distance <= radius]
            low = np.searchsorted(
                edges, node_ids * _MAX_EDGES + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                edges,
                node_ids * _MAX_EDGES + np.minimum(distance + radius, 64),
                "right",
            )
            if (high > low).any():
                stack.append(
                    (
                        np.repeat(query_ids, high - low),
                        children[concat_ranges(low, high - low)],
                    )
                )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
