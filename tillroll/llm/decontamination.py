"""Benchmark contamination detection for training text.

Benchmark items are stored in a BM25 index of word bigrams. Each passage of each document is used as a query,
and block-max WAND retrieves all items that score above a threshold. Each candidate is then verified by the
n-gram overlap of its question and answer with the document. Case, punctuation and whitespace are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    substr,
    when,
    xxhash64,
)

from tillroll.llm.arrays import lengths_to_offsets, run_starts
from tillroll.llm.bm25 import SCORE_UNIT, build_index
from tillroll.llm.chunks import chunk_texts, make_text_udf
from tillroll.llm.grams import Sequences, ngram_hashes, hashed_words
from tillroll.sources.scratch import materialize

# Approximate text size per broadcast index. Larger benchmarks are sharded, with one pass per shard.
INDEX_BYTES = 8 * 2**20

_TERM_SHAPE = (0, 1)
# Passage stride and overlap in words, chosen so that any 17 consecutive words fall within one passage.
_STRIDE = 64
_OVERLAP = 16


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked.

    An item is retrieved if a passage scores at least the equivalent of `min_score` bigrams unique to that item or,
    for an item made mostly of common bigrams, the fraction `min_overlap` of the item's score against itself. An
    item's word is shared if it is in an n-gram of length `run_words` that also occurs near the matching passages.
    An item has leaked if at least `sure_words` words are shared, or at least `min_words` including the fraction
    `min_overlap` of its question. Items shorter than `min_words` cannot be distinguished from chance matches.
    """

    min_score: float = 4.5
    run_words: int = 5
    min_words: int = 8
    sure_words: int = 13
    min_overlap: float = 0.8


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`. If it has several sentences, the last is the answer."""
    text = regexp_replace("text", r"(?<!\s)\s++\z", "")
    prefix = regexp_extract(text, r"(?s)\A.*[.?!:]\s", 0)
    question = when(prefix == "", text).otherwise(prefix)
    answer = substr(text, length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per row of `docs` and item (`item_id`, `question`, `answer`) that has leaked into it.

    The output columns are `doc_id`, `item_id`, the best passage's `score`, `shared_words`, `question_overlap` and
    `answer_overlap`; a question or answer with no words has an overlap of 0. Null texts, questions and answers are
    treated as empty, and null ids as ordinary ids. Items are deduplicated by question and answer, keeping the
    smallest id. Duplicate documents produce duplicate rows, and other columns are ignored. Texts and items may be
    of any length. The result is empty if either input is empty.
    """
    leak_dfs = [
        docs.select("doc_id", leaks.alias("leaks"))
        for leaks in _build_leak_columns(items, rule, index_bytes)
    ]
    return reduce(DataFrame.union, leak_dfs).select("doc_id", inline("leaks"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag, preserving all columns. The documents are not shuffled."""
    for shard, leaks in enumerate(_build_leak_columns(items, rule, index_bytes)):
        # Materialize between passes so that a task never holds several indexes at once.
        docs = (materialize(docs, "uncontaminated") if shard else docs).where(
            size(leaks) == 0
        )
    return docs


def _build_leak_columns(
    items: DataFrame, rule: LeakRule, index_bytes: int
) -> Iterator[Column]:
    """Yield one column per size-bounded shard of items, listing the items that have leaked into `text`."""
    question = coalesce("question", lit(""))
    item_texts = items.select(
        "item_id",
        question.alias("question"),
        concat_ws(" ", question, "answer").alias("text"),
    )
    deduplicated = item_texts.groupBy("question", "text").agg(
        F.min("item_id").alias("item_id")
    )
    num_shards = math.ceil(
        (item_texts.agg(F.sum(octet_length("text"))).first()[0] or 1) / index_bytes
    )
    result_type = (
        f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, score: double, "
        "shared_words: long, question_overlap: double, answer_overlap: double>>"
    )
    for shard in range(num_shards):
        finder = _LeakFinder(
            deduplicated.where(
                pmod(xxhash64("text"), lit(num_shards)) == shard
            ).toArrow(),
            rule,
        )
        yield make_text_udf(items.sparkSession, finder.search, result_type)("text")


class _Passages(NamedTuple):
    """Overlapping passages (sliding windows of words) over a batch of texts, indexed consecutively."""

    words: Sequences
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Sequences) -> _Passages:
        return cls(words, lengths_to_offsets(-(-words.lengths() // _STRIDE)))

    def holding(
        self, positions: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (passage, term) pairs for the passages containing each term, given the terms' start positions."""
        rows = np.searchsorted(self.words.offsets, positions, side="right") - 1
        in_text = positions + _TERM_SHAPE[-1] < self.words.offsets[rows + 1]
        window, word_offset = np.divmod(positions - self.words.offsets[rows], _STRIDE)
        passages = self.offsets[rows] + window
        in_overlap = in_text & (window > 0) & (word_offset < _OVERLAP)
        return np.append(passages[in_text], passages[in_overlap] - 1), np.append(
            terms[in_text], terms[in_overlap]
        )

    def locate(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's text index and its starting word offset within that text."""
        rows = np.searchsorted(self.offsets, passages, side="right") - 1
        return rows, (passages - self.offsets[rows]) * _STRIDE


class _LeakFinder:
    """Holds all the state a task needs to find leaks: a BM25 index of items and their hashed words."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        self.rule = rule
        self.item_ids = items["item_id"].combine_chunks()
        self.question_lengths = _hash_words_in_chunks(items["question"]).lengths()
        self.entries = _Passages.of(_hash_words_in_chunks(items["text"]))
        terms = ngram_hashes(self.entries.words.values, _TERM_SHAPE)
        entries, terms = self.entries.holding(np.arange(len(terms)), terms)
        num_entries = self.entries.offsets[-1]
        has_min_words = (
            np.bincount(entries, minlength=num_entries)
            >= rule.min_words - _TERM_SHAPE[-1]
        )
        self.index = build_index(
            entries,
            terms,
            num_entries,
            has_min_words * rule.min_score / rule.min_overlap,
        )

    def search(self, chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield one array per chunk, containing the list of verified leaks for each text."""
        rule = self.rule
        for texts in chunks:
            words = hashed_words(texts)
            rows, items, scores, starts, ends = self._retrieve(_Passages.of(words))
            overlaps = [
                self._overlap(words.of(row), *candidate)
                for row, *candidate in zip(rows, items, starts, ends)
            ]
            shared, question, answer = np.reshape(overlaps, (-1, 3)).T
            is_leak = (shared >= rule.sure_words) | (shared >= rule.min_words) & (
                question >= rule.min_overlap
            )
            candidates = pa.StructArray.from_arrays(
                [
                    self.item_ids.take(items),
                    scores / SCORE_UNIT,
                    shared.astype(np.int64),
                    question,
                    answer,
                ],
                [
                    "item_id",
                    "score",
                    "shared_words",
                    "question_overlap",
                    "answer_overlap",
                ],
            )
            offsets = np.searchsorted(rows[is_leak], np.arange(len(texts) + 1))
            yield pa.ListArray.from_arrays(offsets, candidates.filter(is_leak))

    def _retrieve(self, passages: _Passages) -> tuple[np.ndarray, ...]:
        """Return the text index, item index, best score and matching word range per candidate, sorted by text."""
        positions, terms = self.index.find_terms(
            ngram_hashes(passages.words.values, _TERM_SHAPE)
        )
        threshold = max(math.ceil(self.rule.min_score * SCORE_UNIT), 1)
        matched_passages, entries, scores = self.index.search(
            *passages.holding(positions, terms), threshold
        ).T
        rows, starts = passages.locate(matched_passages)
        items, _ = self.entries.locate(entries)
        pair_keys = rows * len(self.item_ids) + items
        order = np.argsort(pair_keys)
        group_starts = run_starts(pair_keys[order])
        return (
            rows[order][group_starts],
            items[order][group_starts],
            np.maximum.reduceat(scores[order], group_starts),
            np.minimum.reduceat(starts[order], group_starts),
            np.maximum.reduceat(starts[order], group_starts) + _STRIDE + _OVERLAP,
        )

    def _overlap(
        self, doc_words: np.ndarray, item: int, start: int, end: int
    ) -> tuple[int, float, float]:
        """Return an item's shared word count and its question and answer overlap ratios near a word range."""
        item_words = self.entries.words.of(item)
        shape = range(self.rule.run_words)
        context = doc_words[max(start - len(item_words), 0) : end + len(item_words)]
        context_ngrams = set(ngram_hashes(context, shape).tolist())
        is_shared = np.zeros(len(item_words), bool)
        for position, ngram in enumerate(ngram_hashes(item_words, shape).tolist()):
            if ngram in context_ngrams:
                is_shared[position : position + len(shape)] = True
        question, answer = np.split(is_shared, [self.question_lengths[item]])
        return (
            is_shared.sum(),
            question.sum() / max(len(question), 1),
            answer.sum() / max(len(answer), 1),
        )


def _hash_words_in_chunks(texts: pa.ChunkedArray) -> Sequences:
    parts = [
        hashed_words(chunk)
        for chunk in (pa.array([], pa.string()), *chunk_texts(texts.chunks))
    ]
    lengths = np.concatenate([part.lengths() for part in parts])
    return Sequences(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )
