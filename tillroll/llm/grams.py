"""Vectorized character, word and n-gram hashing for a chunk of texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import lengths_to_offsets

# Odd multipliers with well-mixed bits: 2**64 over the golden ratio, and one from the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9
# Kana and Chinese characters are written without spaces, so each counts as a word.
_CJK_RANGE = slice(0x3040, 0xA000)


class Sequences(NamedTuple):
    """A ragged array with one sequence per text: sequence i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> np.ndarray:
        """Return the sequence for the text at index `row`."""
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        """Return the length of each sequence."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.uint32), self.lengths()
        )


def code_points(texts: pa.Array) -> Sequences:
    """Return the code points of each text, lowercased and padded with a space on both sides."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return Sequences(chars, lengths_to_offsets([len(text) for text in padded]))


def hashed_words(texts: pa.Array) -> Sequences:
    """Return a 64-bit hash of each lowercased word. A word is a run of letters and digits in any script."""
    chars, offsets = code_points(texts)
    class_lookup = np.strings.isalnum(
        np.arange(chars.max(initial=0) + 1, dtype=np.uint32).view("U1")
    ).astype(np.uint8)
    class_lookup[_CJK_RANGE] *= 2
    char_classes = class_lookup.take(chars)
    is_boundary = (char_classes[:-1] & char_classes[1:]) != 1
    starts = np.flatnonzero(is_boundary & (char_classes[1:] > 0)) + 1
    ends = np.flatnonzero(is_boundary & (char_classes[:-1] > 0))

    # A word's polynomial hash is a difference of prefix sums, scaled to be independent of its position.
    powers = np.cumprod(np.full(len(chars), _HASH_BASE, np.uint64))
    prefix_sums = np.cumsum(powers * chars)
    scale = powers[len(chars) - starts] * np.uint64(pow(_HASH_BASE, -len(chars), 2**64))
    return Sequences(
        _mix_bits((prefix_sums[ends] - prefix_sums[starts - 1]) * scale),
        np.searchsorted(starts, offsets),
    )


def ngram_hashes(values: np.ndarray, shape: Sequence[int]) -> np.ndarray:
    """Hash every n-gram in `values`. `shape` lists the element offsets: (0, 1) is a bigram, (0, 2) a skip-gram."""
    count = max(len(values) - shape[-1], 0)
    hashes = np.full(count, shape[-1] << 24, values.dtype)
    for offset in shape:
        hashes += values[offset : offset + count]
        hashes = _mix_bits(hashes)
    return hashes


def ngrams_by_row(
    values: np.ndarray, rows: np.ndarray, shape: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `bits`-bit hashes and row indices of the n-grams that do not cross a text boundary."""
    hashes = ngram_hashes(values, shape) >> (values.itemsize * 8 - bits)
    same_row = rows[: len(hashes)] == rows[shape[-1] :]
    return hashes[same_row], rows[: len(hashes)][same_row]


def _mix_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned integers in place. The mapping is bijective, so it adds no collisions."""
    width = hashes.itemsize * 8
    hashes *= hashes.dtype.type(_MIX_MULTIPLIER >> (64 - width))
    hashes ^= hashes >> (width // 2)
    return hashes
