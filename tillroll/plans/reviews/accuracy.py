"""Missed and overturned matches, and the accuracy metrics derived from them.

An item is *missed* if its first manual review has a reviewer but no product, and a different
reviewer later matches it to one. Self-corrections do not count as misses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from tillroll.functions.dates import seconds_between
from tillroll.operators.history import earliest_per_key, filter_after_first
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import exact_medians, rank_by_count
from tillroll.plans.reviews.attempts import REVIEW_ORDER, manual_reviews
from tillroll.plans.reviews.productivity import analyst_name
from tillroll.sources.scratch import materialize


def missed_match_audit(
    events: DataFrame, *, reviewer_id: int | None = None
) -> DataFrame:
    """Return corrections of missed matches for one or all reviewers, newest first. Duplicates are kept."""
    corrections = _corrections(manual_reviews(events))
    if reviewer_id is not None:
        corrections = corrections.where(col("original_reviewer_id") == reviewer_id)
    return corrections.select(
        "line_item_id",
        "original_reviewer_id",
        "correcting_reviewer_id",
        "original_reviewed_at",
        "corrected_at",
        "corrected_product_id",
    ).orderBy(desc("corrected_at"))


def first_corrections(reviews: DataFrame) -> DataFrame:
    """Return the earliest correction for each missed item in a `manual_reviews` DataFrame."""
    order_by = ["corrected_at", "correcting_reviewer_id", "corrected_product_id"]
    return earliest_per_key(_corrections(reviews), "line_item_id", order_by)


def overturned_matches(events: DataFrame) -> DataFrame:
    """Return distinct reviews in which a different reviewer replaced the product from an item's first review."""
    product_changed = col("matched_product_id") != col("first.matched_product_id")
    return _join_later_reviews(manual_reviews(events), product_changed).distinct()


def first_review_outcomes(reviews: DataFrame) -> DataFrame:
    """Return each item's first review with a `missed` flag, excluding first reviews with a null reviewer.

    Another reviewer matched a product if and only if the min or max reviewer ID among the matches
    differs from the first reviewer's, so a single aggregation replaces a self-join.
    """
    matched_by = when(col("matched_product_id").isNotNull(), col("reviewer_id"))
    items = reviews.groupBy("line_item_id").agg(
        F.min(struct(*REVIEW_ORDER)).alias("first"),
        F.min(matched_by).alias("least_chooser"),
        F.max(matched_by).alias("greatest_chooser"),
    )
    first_reviewer = col("first.reviewer_id")
    matched_by_other = (col("least_chooser") != first_reviewer) | (
        col("greatest_chooser") != first_reviewer
    )
    is_missed = col("first.matched_product_id").isNull() & coalesce(
        matched_by_other, lit(False)
    )
    return items.where(first_reviewer.isNotNull()).select(
        "line_item_id", "first.*", is_missed.alias("missed")
    )


def reviewer_accuracy(events: DataFrame) -> DataFrame:
    """Compute the fraction of each reviewer's first reviews that were not misses."""
    return (
        first_review_outcomes(manual_reviews(events))
        .groupBy("reviewer_id")
        .agg(
            count("*").alias("first_reviews"), count_if("missed").alias("missed_items")
        )
        .withColumn("accuracy", _accuracy())
    )


def analyst_scorecard(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each reviewer's name, items reviewed, accuracy, corrections of others' misses and throughput rank."""
    item_reviewers = materialize(
        manual_reviews(events)
        .groupBy("line_item_id", "reviewer_id")
        .agg(
            F.min(struct(*REVIEW_ORDER)).alias("own_first"),
            (count("matched_product_id") > 0).alias("chose"),
        ),
        "involvements",
    )
    has_reviewer = col("reviewer_id").isNotNull()
    items = item_reviewers.groupBy("line_item_id").agg(
        F.min("own_first").alias("first"),
        count_if(has_reviewer & col("chose")).alias("choosers"),
    )
    is_first_reviewer = col("reviewer_id") == col("first.reviewer_id")
    initially_unmatched = col("first.matched_product_id").isNull()
    matched_by_other = col("choosers") > col("chose").cast("int")
    totals = (
        lookup_join(item_reviewers.where(has_reviewer), items, "line_item_id", "inner")
        .groupBy("reviewer_id")
        .agg(
            count("*").alias("items_reviewed"),
            count_if(is_first_reviewer).alias("first_reviews"),
            count_if(is_first_reviewer & initially_unmatched & matched_by_other).alias(
                "missed_items"
            ),
            count_if(~is_first_reviewer & initially_unmatched & col("chose")).alias(
                "items_corrected"
            ),
        )
    )
    names = accounts.select(col("user_id").alias("reviewer_id"), analyst_name())
    return lookup_join(
        rank_by_count(totals, "items_reviewed", "output_rank"), names, "reviewer_id"
    ).select(
        "reviewer_id",
        "analyst",
        *totals.columns[1:],
        _accuracy().alias("accuracy"),
        "output_rank",
    )


def correction_pairs(events: DataFrame) -> DataFrame:
    """Count first corrections per (original, correcting) reviewer pair, with the median and maximum delay."""
    pair_keys = ["original_reviewer_id", "correcting_reviewer_id"]
    delay = seconds_between("original_reviewed_at", "corrected_at").alias("delay")
    delays = materialize(
        first_corrections(manual_reviews(events)).select(*pair_keys, delay), "delays"
    )
    totals = delays.groupBy(*pair_keys).agg(
        count("*").alias("items"), F.max("delay").alias("max_delay_seconds")
    )
    return totals.join(
        exact_medians(delays, pair_keys, "delay"), pair_keys, "left"
    ).select(
        *pair_keys,
        "items",
        col("median").alias("median_delay_seconds"),
        "max_delay_seconds",
    )


def _accuracy() -> Column:
    return 1 - try_divide("missed_items", "first_reviews")


def _corrections(reviews: DataFrame) -> DataFrame:
    is_correction = (
        col("first.matched_product_id").isNull() & col("matched_product_id").isNotNull()
    )
    return _join_later_reviews(reviews, is_correction).drop("original_product_id")


def _join_later_reviews(reviews: DataFrame, condition: Column) -> DataFrame:
    """Join each item's first review to later reviews by a different reviewer that satisfy `condition`."""
    is_other_reviewer = col("reviewer_id") != col("first.reviewer_id")
    return filter_after_first(
        reviews, "line_item_id", REVIEW_ORDER, is_other_reviewer & condition
    ).select(
        "line_item_id",
        col("first.reviewer_id").alias("original_reviewer_id"),
        col("first.matched_at").alias("original_reviewed_at"),
        col("first.matched_product_id").alias("original_product_id"),
        col("reviewer_id").alias("correcting_reviewer_id"),
        col("matched_at").alias("corrected_at"),
        col("matched_product_id").alias("corrected_product_id"),
    )
