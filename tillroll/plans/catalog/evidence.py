"""Identifier normalization and similarity signatures for matching product records.

The catalog builder's keys retain placeholders and leading zeros. Both cause errors when matching across
sources, so this module converts placeholders to null and strips leading zeros from barcodes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    concat,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_replace,
    sequence,
    size,
    substr,
    transform,
    when,
    xxhash64,
)

from tillroll.functions.text import ColumnOrName, normalize_digits, normalize_identifier

# Normalized placeholders that feeds use for a missing code: empty, all zeros, repeated x's or one of these words.
_PLACEHOLDER_PATTERN = "^(0*|x{3,}|na|none|null|nil|unknown|missing|notavailable|notapplicable|doesnotapply|tba|tbd)$"


def normalize_barcode(value: ColumnOrName) -> Column:
    """Return the digits of a UPC or GTIN without leading zeros, so the two formats are comparable."""
    return _null_if_placeholder(ltrim(normalize_digits(value), lit("0")))


def normalize_product_code(value: ColumnOrName) -> Column:
    """Normalize a model number or SKU, returning null for placeholders."""
    return _null_if_placeholder(normalize_identifier(value))


def typo_signatures(code: Column, *context: Column) -> Column:
    """Return hashes that overlap for codes differing by at most one substitution, deletion or transposition.

    Each signature hashes the context and the code with one character deleted; position 0 leaves the code
    intact. A null code yields an empty array.
    """

    def hash_without_char(position: Column) -> Column:
        return xxhash64(
            *context, concat(left(code, position - 1), substr(code, position + 1))
        )

    return coalesce(
        transform(sequence(lit(0), length(code)), hash_without_char), array()
    )


def minhash_signatures(words: ColumnOrName, bands: int, band_size: int) -> Column:
    """Return the MinHash LSH band hashes for a set of words.

    Two sets match on a given band with probability equal to their Jaccard similarity raised to `band_size`.
    """

    def min_hash(seed: Column) -> Column:
        return array_min(transform(words, lambda word: xxhash64(seed, word)))

    def hash_band(index: Column) -> Column:
        return xxhash64(
            transform(
                sequence(index * band_size, (index + 1) * band_size - 1), min_hash
            )
        )

    return when(
        size(words) > 0, transform(sequence(lit(1), lit(bands)), hash_band)
    ).otherwise(array())


def _null_if_placeholder(key: Column) -> Column:
    return nullif(regexp_replace(key, _PLACEHOLDER_PATTERN, ""), lit(""))
