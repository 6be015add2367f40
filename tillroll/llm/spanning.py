"""Spanning forests over similar fingerprints, computed with few BK-tree lookups.

An edge can be found by querying either endpoint, so one component can be skipped entirely: its internal edges are
redundant, and its outgoing edges are found from the other endpoint. Skipping each bucket's largest component
(Sutton, Ben-Nun and Barak, 2018) avoids most lookups in dense clusters of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.bk_tree import BkForest

# Lookups per search before component sizes are first recomputed. The batch size grows by 50% each iteration.
_INITIAL_LOOKUPS = 16


class ForestSearch(NamedTuple):
    """Unsigned query fingerprints, each to be looked up in its bucket's tree in `forest`."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    forest: BkForest


def find_spanning_edges(
    searches: Sequence[ForestSearch], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root fingerprints and their roots, where a root is the minimum of its component.

    Fingerprints are connected if a search finds them within Hamming distance `radius`. The searches must be
    symmetric: one set queried against its own forest, or two sets each queried against the other's forest.
    """
    fingerprints, query_ids = np.unique(
        np.concatenate([search.fingerprints for search in searches]),
        return_inverse=True,
    )
    _, buckets = np.unique(
        np.concatenate([search.buckets for search in searches]), return_inverse=True
    )
    forest_node_ids = [
        fingerprints.searchsorted(search.forest.fingerprints) for search in searches
    ]
    offsets = lengths_to_offsets([len(search.buckets) for search in searches])

    roots = np.arange(len(fingerprints))
    pending = np.ones(len(query_ids), bool)
    batch_size = _INITIAL_LOOKUPS
    while (
        eligible := pending & _outside_largest_group(roots[query_ids], buckets)
    ).any():
        for search, node_ids, start, end in zip(
            searches, forest_node_ids, offsets, offsets[1:]
        ):
            batch = np.flatnonzero(eligible[start:end])[:batch_size]
            pending[start + batch] = False
            for queries, hits in search.forest.search(
                search.buckets[batch], search.fingerprints[batch], radius
            ):
                _union_sets(roots, query_ids[start + batch[queries]], node_ids[hits])
        batch_size += batch_size // 2
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return fingerprints[non_roots], fingerprints[roots[non_roots]]


def _outside_largest_group(groups: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return a mask of members outside the largest group present in their bucket, breaking ties by group id."""
    priorities = np.bincount(groups)[groups] * len(groups) + groups
    max_priority = np.zeros(len(buckets), np.int64)
    np.maximum.at(max_priority, buckets, priorities)
    return priorities < max_priority[buckets]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. `roots` maps every element to the minimum of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
