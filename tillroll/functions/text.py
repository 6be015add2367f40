"""String helpers for normalizing identifiers, names and labels.

Identifiers must be loaded as strings, because numeric types drop a barcode's leading zeros.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    trim,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def as_text(value: ColumnOrName) -> Column:
    """Cast a value to string, regardless of its source type."""
    return as_column(value).cast("string")


def is_filled(value: ColumnOrName) -> Column:
    """Check whether a value is neither null nor empty. Whitespace counts as non-empty."""
    text = as_text(value)
    return text.isNotNull() & (text != "")


def is_blank(value: ColumnOrName) -> Column:
    """Check whether a value is null, empty or only spaces."""
    text = as_text(value)
    return text.isNull() | (trim(text) == "")


def completeness_score(*values: ColumnOrName) -> Column:
    """Count the values that are neither null nor empty."""
    return sum((is_filled(value).cast("int") for value in values), lit(0))


def lower_trim(value: ColumnOrName) -> Column:
    """Lowercase a value and trim leading and trailing spaces."""
    return lower(trim(as_text(value)))


def fold_or_null(value: ColumnOrName) -> Column:
    """Apply `lower_trim`, converting blank strings to null so they never match in a join."""
    return when(~is_blank(value), lower_trim(value))


def normalize_identifier(value: ColumnOrName) -> Column:
    """Normalize a model number or SKU to lowercase ASCII letters and digits. Nulls are preserved."""
    return regexp_replace(lower(as_text(value)), "[^a-z0-9]+", "")


def normalize_digits(value: ColumnOrName) -> Column:
    """Normalize a barcode to its ASCII digits, keeping leading zeros. Null becomes an empty string."""
    return coalesce(regexp_replace(as_text(value), "[^0-9]+", ""), lit(""))


def words(value: ColumnOrName) -> Column:
    """Extract sorted, distinct, lowercase ASCII alphanumeric tokens. Null becomes an empty array."""
    text = lower(coalesce(as_text(value), lit("")))
    return sort_array(array_distinct(regexp_extract_all(text, lit("[a-z0-9]+"), 0)))


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two arrays, or null if both are empty."""
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def decode_enum(
    code: ColumnOrName, labels: Mapping[int, str], null_label: str | None = None
) -> Column:
    """Map an enum code to its label. Unmapped codes are cast to string, and null maps to `null_label`."""
    code = as_column(code)
    label_expr = when(code.isNull(), lit(null_label))
    for enum_value, label in labels.items():
        label_expr = label_expr.when(code == enum_value, label)
    return label_expr.otherwise(as_text(code))


def deep_link(base_url: str, record_id: ColumnOrName) -> Column:
    """Build the URL of a record in an external tool, or return null if the ID is null."""
    return concat(lit(base_url), as_text(record_id))
