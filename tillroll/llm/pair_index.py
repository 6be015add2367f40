"""Apply byte-pair encoding (BPE) merges to a batch of words using an inverted index of pair positions."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import run_starts
from tillroll.llm.grams import Sequences

_BOUNDARY = -1
_TOMBSTONE = -2
_POSITION_BATCH_SIZE = 2**17


class Merges(NamedTuple):
    """BPE merge table: the `left`, `right` and `merged` token ids by rank, plus a sorted pair-to-rank lookup."""

    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def of(
        cls, pairs: Sequence[Sequence[str]], vocabulary: Mapping[str, int]
    ) -> Merges:
        """Build a tokenizer's merge table. Each merge must create a new token from previously defined tokens."""
        token_ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        left, right, merged = np.array(token_ids, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(token_ids))
        token_ranks = np.full(max(vocabulary.values()) + 1, -1)
        token_ranks[merged] = ranks
        if (token_ranks[merged] != ranks).any() or (
            np.maximum(token_ranks[left], token_ranks[right]) >= ranks
        ).any():
            raise ValueError("each merge must make a new token from earlier ones")
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        return cls(
            left, right, merged, np.append(keys[order], np.iinfo(np.int64).max), order
        )


def apply_merges(words: Sequences, merges: Merges) -> Sequences:
    """Convert each word from character ids to token ids by applying BPE merges.

    All words are stored in one linked list of symbols. An index maps each rank to the positions of its pair,
    and merges are applied in ascending rank order. Each merge indexes the new adjacent pairs. Stale entries stay
    in the index and are skipped when their rank is processed. Runtime is near linear regardless of word length.
    """
    symbols = np.insert(words.values.astype(np.int32), words.offsets, _BOUNDARY)
    next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs(positions: np.ndarray) -> None:
        keys = _pair_keys(symbols[positions], symbols[next_pos[positions]])
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]
        bounds = np.append(run_starts(keys), len(keys))
        pairs = keys[bounds[:-1]]
        slots = merges.sorted_pairs.searchsorted(pairs)
        matched = np.flatnonzero(merges.sorted_pairs[slots] == pairs)
        ranks = merges.sorted_ranks[slots[matched]]
        for rank, start, end in zip(
            ranks.tolist(), bounds[matched].tolist(), bounds[matched + 1].tolist()
        ):
            if rank not in positions_by_rank:
                positions_by_rank[rank] = []
                heapq.heappush(rank_heap, rank)
            positions_by_rank[rank].append(positions[start:end])

    for start in range(0, len(symbols) - 1, _POSITION_BATCH_SIZE):
        index_pairs(
            np.arange(
                start,
                min(start + _POSITION_BATCH_SIZE, len(symbols) - 1),
                dtype=np.int32,
            )
        )
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        left = merges.left[rank]
        right = merges.right[rank]
        positions = np.concatenate(positions_by_rank.pop(rank))
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _drop_overlaps(np.sort(positions), next_pos)
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merges.merged[rank], _TOMBSTONE
        next_pos[positions] = successors = next_pos[right_positions]
        prev_pos[successors] = positions
        predecessors = prev_pos[positions]
        index_pairs(
            np.concatenate(
                [predecessors[symbols[predecessors] != merges.merged[rank]], positions]
            )
        )

    symbols = symbols[symbols != _TOMBSTONE]
    boundaries = np.flatnonzero(symbols == _BOUNDARY)
    return Sequences(
        symbols[symbols != _BOUNDARY], boundaries - np.arange(len(boundaries))
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into an int64 key, which is negative if either side is a sentinel."""
    return left.astype(np.int64) << 32 | right


def _drop_overlaps(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other sorted position, from the left, in each run of overlapping pairs (e.g. a repeated letter)."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
