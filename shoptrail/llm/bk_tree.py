"""BK-trees over 64-bit fingerprints under Hamming distance, stored in flat arrays.

The children of a node are keyed by their distance to it. By the triangle inequality, a query with
radius r at distance d from a node only needs to visit the children keyed d - r to d + r.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shoptrail.llm.arrays import changes, lengths_to_offsets, concat_ranges

# Number of (query, node) pairs processed per vectorized batch.
FRONTIER_SIZE = 1 << 15

# Entry d masks the edges keyed 1 to d.
EDGE_MASKS = np.array([(1 << distance) - 1 for distance in range(65)], np.uint64)


class Forest(NamedTuple):
    """One tree per key. Nodes are in breadth-first order, so the roots come first, sorted by key.

    Bit d - 1 of a node's ``edges`` is set if it has a child at distance d.
    """

    keys: np.ndarray
    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> "Forest":
        """Build the trees level by level, using the first value of each subtree as its root."""
        levels, subtree_ids = [], keys
        while len(values):
            order = np.argsort(subtree_ids, kind="stable")
            keys = keys[order]
            values = values[order]
            is_root = changes(subtree_ids[order])
            parent = np.cumsum(is_root) - 1
            distance = np.bitwise_count(values ^ values[is_root][parent])
            is_descendant = distance > 0
            edges = np.zeros(parent[-1] + 1, np.uint64)
            np.bitwise_or.at(
                edges,
                parent[is_descendant],
                np.uint64(1) << (distance[is_descendant] - 1),
            )
            levels.append((keys[is_root], values[is_root], edges))
            keys = keys[is_descendant]
            values = values[is_descendant]
            subtree_ids = (parent * 65 + distance)[is_descendant]
        return cls(*map(np.concatenate, zip(*levels)))

    def search(
        self, keys: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(query, node)`` indices that share a key and are within ``radius``."""
        child_offsets = lengths_to_offsets(np.bitwise_count(self.edges))
        num_roots = len(self.keys) - child_offsets[-1]
        nodes = np.minimum(np.searchsorted(self.keys[:num_roots], keys), num_roots - 1)
        queries = np.flatnonzero(self.keys[nodes] == keys)
        stack = [(queries, nodes[queries])]
        while stack:
            queries, nodes = stack.pop()
            distance = np.bitwise_count(values[queries] ^ self.values[nodes]).astype(
                np.int64
            )
            is_match = distance <= radius
            yield queries[is_match], nodes[is_match]

            edges = self.edges[nodes]
            child_start = np.bitwise_count(
                edges & EDGE_MASKS.take(distance - radius - 1, mode="clip")
            )
            child_end = np.bitwise_count(
                edges & EDGE_MASKS.take(distance + radius, mode="clip")
            )
            queries = np.repeat(queries, child_end - child_start)
            nodes = concat_ranges(
                num_roots + child_offsets[nodes] + child_start, child_end - child_start
            )
            for start in range(0, len(nodes), FRONTIER_SIZE):
                stack.append(
                    (
                        queries[start : start + FRONTIER_SIZE],
                        nodes[start : start + FRONTIER_SIZE],
                    )
                )
