"""A classifier that scores unmatched first reviews by missed-match risk, used to prioritize audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    log2,
    size,
    struct,
    when,
)

from tillroll.functions.text import as_text, fold_or_null, words
from tillroll.operators.classifier import Model, train_classifier, with_probability
from tillroll.operators.history import earliest_per_key, latest_per_key
from tillroll.operators.joins import lookup_join
from tillroll.plans.reviews.attempts import (
    ATTEMPT_FIELDS,
    REVIEW_ORDER,
    explode_attempts,
    is_manual,
)

FEATURES = (
    "reviewer",
    "confidence",
    "confidence_band",
    "had_suggestion",
    "title",
    "title_length",
    "store",
    "source",
)


def unmatched_first_reviews(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Build model features for items whose first review has a reviewer and a timestamp but no matched product.

    Features use only data available at that review. The label is `missed`, derived from `corrected_at`.
    """
    id_cols = [
        "line_item_id",
        fold_or_null("parsed_document.origin_entity_id").alias("line_key"),
    ]
    attempts = explode_attempts(
        events.where(col("line_item_id").isNotNull()), ATTEMPT_FIELDS, id_cols
    )
    reviews = attempts.where(is_manual()).select(
        "line_item_id", *REVIEW_ORDER, "line_key"
    )
    unmatched_items = (
        earliest_per_key(reviews, "line_item_id", REVIEW_ORDER)
        .dropna(subset=["reviewer_id", "matched_at"])
        .where(col("matched_product_id").isNull())
        .select(
            "line_item_id",
            struct("reviewer_id", "matched_at", "line_key").alias("first"),
        )
    )

    has_product = col("matched_product_id").isNotNull()
    is_correction = (
        is_manual() & has_product & (col("reviewer_id") != col("first.reviewer_id"))
    )
    is_prior_suggestion = ~is_manual() & (col("matched_at") < col("first.matched_at"))
    suggestion = struct(
        "matched_at",
        col("top_confidence_score").alias("score"),
        has_product.alias("has_product"),
    )
    outcomes = (
        lookup_join(attempts.drop("line_key"), unmatched_items, "line_item_id", "inner")
        .groupBy("line_item_id", "first")
        .agg(
            F.min(when(is_correction, col("matched_at"))).alias("corrected_at"),
            F.max(when(is_prior_suggestion, suggestion)).alias("suggestion"),
        )
        .select("*", "first.*")
    )
    return lookup_join(outcomes, _receipt_features(receipts), "line_key").select(
        "line_item_id",
        "reviewer_id",
        col("matched_at").alias("reviewed_at"),
        "corrected_at",
        col("corrected_at").isNotNull().alias("missed"),
        as_text("reviewer_id").alias("reviewer"),
        (col("suggestion.score") / 100).alias("confidence"),
        coalesce(as_text(floor(col("suggestion.score") / 10)), lit("none")).alias(
            "confidence_band"
        ),
        col("suggestion.has_product").alias("had_suggestion"),
        "title",
        as_text(ceil(log2(size(words("title")) + 1))).alias("title_length"),
        "store",
        "source",
    )


def train_missed_match_model(items: DataFrame, cutoff: date) -> Model:
    """Train on `unmatched_first_reviews` before `cutoff`, ignoring later corrections to avoid label leakage."""
    training_items = items.where(col("reviewed_at") < lit(cutoff))
    corrected_before_cutoff = coalesce(col("corrected_at") < lit(cutoff), lit(False))
    return train_classifier(
        training_items.withColumn("missed", corrected_before_cutoff), "missed", FEATURES
    )


def missed_match_risk(items: DataFrame, model: Model, since: date) -> DataFrame:
    """Predict `risk` for each row of `unmatched_first_reviews` reviewed on or after `since`."""
    scored = with_probability(
        model, items.where(col("reviewed_at") >= lit(since)), FEATURES, "risk"
    )
    return scored.select("line_item_id", "reviewer_id", "missed", "risk")


def _receipt_features(receipts: DataFrame) -> DataFrame:
    """Return the normalized title, store and source system, deduplicated by receipt line."""
    source_cols = {
        "line_key": "line_item_guid",
        "title": "line_item_title",
        "store": "ocr_vendor_name",
        "source": "source_system",
    }
    lines = receipts.select(
        *(fold_or_null(column).alias(name) for name, column in source_cols.items())
    )
    return latest_per_key(lines, "line_key", ["title", "store", "source"])
