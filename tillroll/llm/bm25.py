"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import concat_ranges, run_starts

# Scores are fixed-point integers so bounds and sums compare exactly. One unit is the weight of the rarest term.
SCORE_UNIT = 2**16
_FILTER_BITS = 22


class Bm25Index(NamedTuple):
    """Posting lists over `size` documents, concatenated in the order of the term hashes in `terms`.

    A posting is encoded as `term_id * (size + 1) + doc_id`, so one binary search advances any cursor. Each
    list ends with a sentinel posting whose document ID is `size`. Blocks are identified by their last posting.
    """

    size: int
    terms: np.ndarray
    term_filter: np.ndarray
    term_max: np.ndarray
    postings: np.ndarray
    impacts: np.ndarray
    block_ends: np.ndarray
    block_max: np.ndarray

    def find_terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term IDs of the hashes found in the index."""
        positions = np.flatnonzero(self.term_filter[_filter_slots(hashes)])
        term_ids = np.searchsorted(self.terms, hashes[positions]).clip(
            max=len(self.terms) - 1
        )
        is_match = self.terms[term_ids] == hashes[positions]
        return positions[is_match], term_ids[is_match]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query_id, doc_id, score) rows for documents scoring at least `threshold`, which must be positive.

        `query_ids` and `term_ids` are parallel arrays; duplicate pairs count once. Each query has one cursor
        per term's posting list, and each iteration performs one WAND step for all queries.
        """
        stride = self.size + 1
        pairs = np.sort(query_ids * len(self.terms) + term_ids)
        query_ids, term_ids = np.divmod(
            pairs[run_starts(pairs)], max(len(self.terms), 1)
        )
        doc_ids = self._seek(term_ids, 0)
        hits = [np.zeros((0, 3), np.int64)]
        while True:
            bounds = self.term_max[term_ids] * (doc_ids < self.size)
            active = np.flatnonzero(
                (bounds > 0) & (np.bincount(query_ids, bounds)[query_ids] >= threshold)
            )
            if not len(active):
                return np.concatenate(hits)
            active = active[np.argsort(query_ids[active] * stride + doc_ids[active])]
            query_ids = query_ids[active]
            term_ids = term_ids[active]
            doc_ids = doc_ids[active]
            bounds = bounds[active]
            query_starts = run_starts(query_ids)
            query_groups = np.repeat(
                np.arange(len(query_starts)),
                np.diff(query_starts, append=len(query_ids)),
            )

            # The pivot is the first document at which the cumulative upper bound reaches the threshold.
            cum_bounds = np.cumsum(bounds)
            pivots = doc_ids[
                np.searchsorted(
                    cum_bounds,
                    cum_bounds[query_starts] - bounds[query_starts] + threshold,
                )
            ]
            leading_cursors = np.flatnonzero(doc_ids <= pivots[query_groups])
            query_groups = query_groups[leading_cursors]
            term_bases = term_ids[leading_cursors] * stride
            pivot_postings = term_bases + pivots[query_groups]

            # Score the pivot only if its block-max upper bound also reaches the threshold.
            blocks = np.searchsorted(self.block_ends, pivot_postings)
            is_candidate = (
                np.bincount(query_groups, self.block_max[blocks]) >= threshold
            )
            should_score = is_candidate[query_groups]
            positions = np.searchsorted(self.postings, pivot_postings[should_score])
            impacts = self.impacts[positions] * (
                self.postings[positions] == pivot_postings[should_score]
            )
            scores = np.bincount(
                query_groups[should_score], impacts, len(query_starts)
            ).astype(np.int64)
            hits.append(
                np.column_stack([query_ids[query_starts], pivots, scores])[
                    scores >= threshold
                ]
            )

            # Otherwise skip ahead: no document can qualify until a current block ends or the next cursor is reached.
            doc_ids[leading_cursors] = np.minimum(
                self.block_ends[blocks] - term_bases + 1, self.size
            )
            target_doc_ids = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(doc_ids, query_starts)
            )
            doc_ids[leading_cursors] = self._seek(
                term_ids[leading_cursors], target_doc_ids[query_groups]
            )

    def _seek(
        self, term_ids: np.ndarray, target_doc_ids: np.ndarray | int
    ) -> np.ndarray:
        """Return the first document ID at or after the target in each term's posting list."""
        term_bases = term_ids * (self.size + 1)
        return (
            self.postings[np.searchsorted(self.postings, term_bases + target_doc_ids)]
            - term_bases
        )


def build_index(
    doc_ids: np.ndarray,
    hashes: np.ndarray,
    num_docs: int,
    min_total_weights: np.ndarray | float = 0,
    k1: float = 0.9,
    b: float = 0.4,
    block_size: int = 32,
) -> Bm25Index:
    """Build a BM25 index from term occurrences, given as parallel arrays of document IDs and term hashes.

    A document whose term weights sum to less than its `min_total_weights` value is boosted to that minimum.
    Weights are measured relative to the rarest term.
    """
    stride = num_docs + 1
    terms, term_ids = np.unique(hashes, return_inverse=True)
    sentinels = np.arange(len(terms)) * stride + num_docs
    postings, term_freqs = np.unique(
        np.concatenate([term_ids * stride + doc_ids, sentinels]), return_counts=True
    )
    posting_terms, posting_docs = np.divmod(postings, stride)

    doc_freqs = np.bincount(posting_terms) - 1
    idf = np.log((num_docs + 1) / (doc_freqs + 0.5)) / np.log((num_docs + 1) / 1.5)
    relative_lengths = (
        np.bincount(doc_ids, minlength=stride) * num_docs / max(len(doc_ids), 1)
    )
    saturation = (
        term_freqs
        * (k1 + 1)
        / (term_freqs + k1 * (1 - b + b * relative_lengths[posting_docs]))
    )
    weights = idf[posting_terms] * saturation
    total_weights = np.bincount(posting_docs, weights, stride)[:num_docs]
    boosts = np.append(
        np.maximum(
            min_total_weights / np.where(total_weights > 0, total_weights, 1), 1
        ),
        0,
    )
    impacts = np.ceil(SCORE_UNIT * weights * boosts[posting_docs]).astype(np.int64)

    block_starts = np.flatnonzero(
        concat_ranges(np.zeros_like(doc_freqs), doc_freqs + 1) % block_size == 0
    )
    term_filter = np.zeros(2**_FILTER_BITS, bool)
    term_filter[_filter_slots(terms)] = True
    return Bm25Index(
        num_docs,
        terms,
        term_filter,
        np.maximum.reduceat(impacts, run_starts(posting_terms)),
        postings,
        impacts,
        np.maximum.reduceat(postings, block_starts),
        np.maximum.reduceat(impacts, block_starts),
    )


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)
