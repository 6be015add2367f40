"""Content hashes for identifying and comparing rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    sha1,
    when,
    xxhash64,
)

from tillroll.functions.text import ColumnOrName, as_column, as_text


def fingerprint(*values: ColumnOrName) -> Column:
    """Return the SHA-1 hex digest of the values, a compact key that avoids shuffling long strings.

    Values are length-prefixed so that nulls, empty strings and different column boundaries hash differently.
    """
    texts = map(as_text, values)
    length_prefixed = [
        coalesce(concat(length(text), lit(":"), text), lit("-")) for text in texts
    ]
    return sha1(concat(*length_prefixed))


def hash_or_null(value: ColumnOrName) -> Column:
    """Hash a value to a compact 64-bit join key. Nulls are preserved so they never match."""
    return when(as_column(value).isNotNull(), xxhash64(value))


def as_uuid(digest: ColumnOrName) -> Column:
    """Format a `fingerprint` digest as a name-based UUID."""
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "$1-$2-5$3-a$4-$5"
    )
