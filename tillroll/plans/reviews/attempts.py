"""Extract the match attempts nested in review events.

An item's attempts can span several events and be duplicated or out of order, so this module
always orders attempts by their field values rather than by array position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, arrays_zip, col, struct, when

from tillroll.functions.dates import seconds_between
from tillroll.functions.text import ColumnOrName, as_column
from tillroll.operators.history import flatten_entries, latest_per_key

AUTOMATIC = "Automatic"
ATTEMPT_FIELDS = (
    "matched_at",
    "reviewer_id",
    "matched_product_id",
    "match_type",
    "top_confidence_score",
)

# Sort key for an item's reviews. Null timestamps sort first.
REVIEW_ORDER = ("matched_at", "reviewer_id", "matched_product_id")


def is_manual(match_type: ColumnOrName = "match_type") -> Column:
    """Check whether an attempt is manual: any non-null match type other than 'Automatic'."""
    return as_column(match_type) != AUTOMATIC


def explode_attempts(
    events: DataFrame,
    fields: Sequence[str],
    parent_columns: Sequence[ColumnOrName] = ("line_item_id",),
    *,
    outer: bool = False,
) -> DataFrame:
    """Return one row per attempt with `matched_at`, the requested `fields` and the event's `parent_columns`.

    Timestamps may be strings; unparseable values become null.
    """
    fields = list(dict.fromkeys(["matched_at", *fields]))
    attempts = flatten_entries(
        events, "match_attempts", fields, parent_columns, outer=outer
    ).drop("position")
    return attempts.withColumn(
        "matched_at", col("matched_at").try_cast("timestamp_ntz")
    )


def manual_reviews(events: DataFrame) -> DataFrame:
    """Return manual attempts with a non-null `line_item_id`, including duplicates."""
    attempts = explode_attempts(
        events.where(col("line_item_id").isNotNull()), [*REVIEW_ORDER, "match_type"]
    )
    return attempts.where(is_manual()).drop("match_type")


def reviewer_activity(events: DataFrame) -> DataFrame:
    """Return attempts of any match type with a non-null reviewer and timestamp."""
    return explode_attempts(events, ["reviewer_id"]).dropna(
        subset=["reviewer_id", "matched_at"]
    )


def flatten_attempts(events: DataFrame) -> DataFrame:
    """Return one row per event and array position. An event without attempts gets one row of null attempt fields."""
    parent_columns = ["event_id", "line_item_id", "document_id"]
    distinct_events = events.select(*parent_columns, "match_attempts").distinct()
    attempts = flatten_entries(
        distinct_events, "match_attempts", ATTEMPT_FIELDS, parent_columns, outer=True
    )
    return attempts.select(
        "event_id", "position", "line_item_id", "document_id", *ATTEMPT_FIELDS
    )


def latest_match_per_document(events: DataFrame) -> DataFrame:
    """Return each document's latest attempt of any type, with the line and product IDs from its event.

    Each event is first reduced to its own latest attempt. The rest is a plain aggregation, so this also
    supports streaming DataFrames.
    """
    fields = ["matched_at", "match_type", "top_confidence_score"]
    id_fields = ["origin_entity_id", "global_product_catalog_id"]
    field_arrays = {name: col(f"match_attempts.{name}") for name in fields}
    field_arrays["matched_at"] = field_arrays["matched_at"].try_cast(
        "array<timestamp_ntz>"
    )
    latest = array_max(
        arrays_zip(*(column.alias(name) for name, column in field_arrays.items()))
    )
    reduced = events.select(
        "document_id",
        latest.alias("newest"),
        *(f"parsed_document.{name}" for name in id_fields),
    )
    return latest_per_key(
        reduced.select("document_id", "newest.*", *id_fields),
        "document_id",
        [*fields, *id_fields],
    )


def first_manual_review(events: DataFrame) -> DataFrame:
    """Return each item's first manual review and the wait in seconds since the item's first event."""
    item_events = events.where(col("line_item_id").isNotNull())
    attempts = explode_attempts(
        item_events,
        [*REVIEW_ORDER, "match_type"],
        ["line_item_id", "created_at"],
        outer=True,
    )
    items = attempts.groupBy("line_item_id").agg(
        F.min(when(is_manual(), struct(*REVIEW_ORDER))).alias("first"),
        F.min("created_at").alias("queued_at"),
    )
    return items.where(col("first").isNotNull()).select(
        "line_item_id",
        "first.reviewer_id",
        "first.matched_at",
        "first.matched_product_id",
        "queued_at",
        seconds_between("queued_at", "first.matched_at").alias("wait_seconds"),
    )
