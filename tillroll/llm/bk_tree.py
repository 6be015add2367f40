"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), with build and search vectorized per level."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import concat_ranges, lengths_to_offsets, run_starts

# Maximum number of (query, node) pairs visited per batch, to bound memory use during search.
_VISIT_BATCH_SIZE = 2**16
# Entry d is the bitmask of all edges with distance <= d.
_EDGE_MASKS = np.array([2**distance - 1 for distance in range(65)], np.uint64)


class BkForest(NamedTuple):
    """One BK-tree per key, with the nodes of all trees in breadth-first order; node i is the root for key i.

    Bit d - 1 of a node's `edges` is set if it has a child at Hamming distance d. A node's children
    are stored contiguously, sorted by that distance.
    """

    keys: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    def search(
        self, keys: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) index pairs within Hamming distance `radius`.

        Each query searches only the tree for its key. By the triangle inequality, a query at distance d
        from a node only needs to follow edges in [d - radius, d + radius].
        """
        child_offsets = len(self.keys) + lengths_to_offsets(
            np.bitwise_count(self.edges)
        )
        below_range_masks = _EDGE_MASKS[(np.arange(65) - radius - 1).clip(min=0)]
        in_range_masks = (
            _EDGE_MASKS[(np.arange(65) + radius).clip(max=64)] & ~below_range_masks
        )
        roots = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        matched_queries = np.flatnonzero(self.keys[roots] == keys)
        stack = [(matched_queries, roots[matched_queries])]
        while stack:
            queries, nodes = stack.pop()
            if len(queries) > _VISIT_BATCH_SIZE:
                stack.extend(zip(np.array_split(queries, 2), np.array_split(nodes, 2)))
            elif len(queries):
                distances = np.bitwise_count(
                    fingerprints[queries] ^ self.fingerprints[nodes]
                )
                hits = np.flatnonzero(distances <= radius)
                yield queries[hits], nodes[hits]
                edges = self.edges[nodes]
                child_counts = np.bitwise_count(edges & in_range_masks[distances])
                starts = child_offsets[nodes] + np.bitwise_count(
                    edges & below_range_masks[distances]
                )
                stack.append(
                    (
                        np.repeat(queries, child_counts),
                        concat_ranges(starts, child_counts),
                    )
                )


def build_forest(keys: np.ndarray, fingerprints: np.ndarray) -> BkForest:
    """Build one BK-tree per key from unsigned fingerprints, deduplicating within each tree."""
    edges = np.zeros(len(keys), np.uint64)
    levels, num_nodes = [], 0
    # Group fingerprints by target slot. The first in each group becomes the node, and the rest form its subtrees.
    slots = keys
    while len(slots):
        order = np.argsort(slots, kind="stable")
        slots = slots[order]
        fingerprints = fingerprints[order]
        group_starts = run_starts(slots)
        if levels:
            parents, bits = np.divmod(slots[group_starts], 64)
            np.bitwise_or.at(edges, parents, np.uint64(1) << bits.astype(np.uint64))
        levels.append(fingerprints[group_starts])
        parents = np.repeat(
            np.arange(len(group_starts)), np.diff(group_starts, append=len(slots))
        )
        distances = np.bitwise_count(fingerprints ^ levels[-1][parents])
        is_descendant = distances > 0
        slots = ((num_nodes + parents) * 64 + distances - 1)[is_descendant]
        fingerprints = fingerprints[is_descendant]
        num_nodes += len(group_starts)
    return BkForest(np.unique(keys), np.concatenate(levels), edges[:num_nodes])
