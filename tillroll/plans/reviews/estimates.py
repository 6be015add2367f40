"""Approximate review metrics based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    to_date,
    xxhash64,
)

from tillroll.functions.dates import month_start, seconds_between, week_start
from tillroll.plans.reviews.attempts import is_manual, manual_reviews, reviewer_activity

# 2**14 registers give a standard error of 0.8 percent and a sketch of at most 16 KB.
_REGISTER_BITS = 14

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = (50, 90, 99)


def daily_item_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the items reviewed per reviewer and `day`."""
    activity = reviewer_activity(events.where(col("line_item_id").isNotNull()))
    return activity.groupBy("reviewer_id", to_date("matched_at").alias("day")).agg(
        hll_sketch_agg("line_item_id", _REGISTER_BITS).alias("sketch")
    )


def approx_items_reviewed(sketches: DataFrame) -> DataFrame:
    """Estimate distinct items per reviewer and month from `daily_item_sketches`. Null keys mark cube totals."""
    monthly = sketches.groupBy("reviewer_id", month_start("day").alias("month")).agg(
        hll_union_agg("sketch").alias("sketch")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return monthly.cube("reviewer_id", "month").agg(estimate.alias("approx_items"))


def approx_review_wait(events: DataFrame) -> DataFrame:
    """Estimate percentiles of the seconds from an event to its own first manual review, per week and bucket."""
    reviewed_at = array_min(
        F.filter("match_attempts", lambda entry: is_manual(entry["match_type"]))[
            "matched_at"
        ]
    )
    wait_times = events.select(
        "event_id",
        week_start("created_at").alias("week_start"),
        "bucket_name",
        seconds_between("created_at", reviewed_at).alias("wait"),
    )
    percentiles = percentile_approx(
        "wait", [percent / 100 for percent in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        wait_times.where(col("wait") >= 0)
        .distinct()
        .groupBy("week_start", "bucket_name")
        .agg(
            count("*").alias("event_count"),
            *(
                percentiles[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def audit_sample(events: DataFrame, *, size: int, seed: int) -> DataFrame:
    """Sample each reviewer's items uniformly, with a sampling `weight` for extrapolating to the population.

    Items with the lowest hashes are selected, so a seed gives the same sample regardless of row order.
    A top-k pass runs within hash buckets first, which keeps a high-volume reviewer from skewing a single
    task at any sample size.
    """
    items = (
        manual_reviews(events)
        .where(col("reviewer_id").isNotNull())
        .select("reviewer_id", "line_item_id")
    )
    population = items.distinct()
    population_sizes = population.groupBy("reviewer_id").agg(
        count("*").alias("population")
    )
    candidates = population.withColumn(
        "lot", xxhash64(lit(seed), "reviewer_id", "line_item_id")
    )
    for partition_keys in (["reviewer_id", pmod("lot", lit(256))], ["reviewer_id"]):
        sample_rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy("lot", "line_item_id")
        )
        candidates = candidates.withColumn("draw", sample_rank).where(
            col("draw") <= size
        )
    weight = col("population") / least("population", lit(size))
    return candidates.join(population_sizes, "reviewer_id").select(
        "reviewer_id", "draw", "line_item_id", "population", weight.alias("weight")
    )
