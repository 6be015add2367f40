"""Measure reviewers' agreement with the automatic matcher and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from tillroll.operators.history import latest_per_key
from tillroll.operators.joins import lookup_join
from tillroll.plans.reviews.attempts import explode_attempts, is_manual, manual_reviews
from tillroll.sources.scratch import materialize

_FULL_WEIGHT = 1000


def auto_match_precision(events: DataFrame) -> DataFrame:
    """Compute how often an item's latest review confirms its latest automatic match, per confidence score.

    `share_at_or_above` is the expected precision when that score is used as the acceptance threshold.
    """
    order_by = ["matched_at", "top_confidence_score", "matched_product_id"]
    attempts = explode_attempts(
        events.where(col("line_item_id").isNotNull()), [*order_by, "match_type"]
    )
    items = attempts.groupBy("line_item_id").agg(
        F.max(when(~is_manual(), struct(*order_by))).alias("automatic"),
        F.max(when(is_manual(), struct(*order_by))).alias("manual"),
    )
    score = col("automatic.top_confidence_score")
    product = col("automatic.matched_product_id")
    score_counts = (
        items.where(score.isNotNull() & product.isNotNull())
        .groupBy(score.alias("top_confidence_score"))
        .agg(
            count("*").alias("items"),
            count("manual").alias("reviewed"),
            count_if(col("manual.matched_product_id") == product).alias("confirmed"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per score from 0 to 100.
    window = Window.orderBy(desc("top_confidence_score"))
    return score_counts.withColumns(
        {
            "confirmed_share": try_divide("confirmed", "reviewed"),
            "share_at_or_above": try_divide(
                F.sum("confirmed").over(window), F.sum("reviewed").over(window)
            ),
        }
    )


def reviewer_reliability(events: DataFrame, *, iterations: int = 5) -> DataFrame:
    """Weight each reviewer by their agreement with the weighted consensus on items with multiple reviewers.

    A vote is the reviewer's latest choice for an item, including a null product. All reviewers start at
    full weight. Each iteration computes the consensus per item, leaving ties undecided, and then sets
    every weight to the reviewer's smoothed agreement rate.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    votes = materialize(_multi_reviewer_votes(events), "votes")
    weighted_votes = votes.withColumn("weight", lit(_FULL_WEIGHT))
    for _ in range(iterations):
        weights = materialize(
            _reviewer_weights(votes, _weighted_consensus(weighted_votes)), "standings"
        )
        weighted_votes = lookup_join(
            votes, weights.select("reviewer_id", "weight"), "reviewer_id", "inner"
        )
    return weights


def _multi_reviewer_votes(events: DataFrame) -> DataFrame:
    """Return the votes on items with at least two distinct reviewers."""
    reviews = manual_reviews(events).where(col("reviewer_id").isNotNull())
    latest_reviews = latest_per_key(
        reviews, ["line_item_id", "reviewer_id"], ["matched_at", "matched_product_id"]
    )
    item_flags = reviews.groupBy("line_item_id").agg(
        (F.min("reviewer_id") < F.max("reviewer_id")).alias("shared")
    )
    votes = latest_reviews.select(
        "line_item_id", "reviewer_id", col("matched_product_id").alias("choice")
    )
    return lookup_join(votes, item_flags.where("shared"), "line_item_id", "left_semi")


def _weighted_consensus(weighted_votes: DataFrame) -> DataFrame:
    """Return each item's highest-weighted choice. Ties, where the min and max top choices differ, are dropped."""
    support = weighted_votes.groupBy("line_item_id", "choice").agg(
        F.sum("weight").alias("support")
    )
    top_choices = support.groupBy("line_item_id").agg(
        F.max(struct("support", "choice"))["choice"].alias("verdict"),
        F.min(struct(-col("support"), "choice"))["choice"].alias("rival"),
    )
    consensus = top_choices.where(col("verdict").eqNullSafe(col("rival")))
    return consensus.select("line_item_id", "verdict", lit(True).alias("is_decided"))


def _reviewer_weights(votes: DataFrame, consensus: DataFrame) -> DataFrame:
    agrees = col("is_decided") & col("choice").eqNullSafe(col("verdict"))
    vote_counts = (
        lookup_join(votes, consensus, "line_item_id")
        .groupBy("reviewer_id")
        .agg(
            count("*").alias("votes"),
            count("is_decided").alias("decided"),
            count_if(agrees).alias("agreed"),
        )
    )
    weight = floor(_FULL_WEIGHT * (col("agreed") + 1) / (col("decided") + 2))
    return vote_counts.withColumn("weight", weight.cast("int"))
