"""Document keys and the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, isnull, struct, xxhash64

DOCUMENT_KEY_COLUMN = "document"


def document_key() -> Column:
    """Return a compact key shared by rows with the same `doc_id` and `text`. It sorts by id, with nulls last."""
    key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    return key.alias(DOCUMENT_KEY_COLUMN)


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's document key, with the original columns nested in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
