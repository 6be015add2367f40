"""Intake metrics for the review queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, to_date, when

from tillroll.functions.dates import is_business_day, iso_weekday, weekday_label
from tillroll.operators.timeseries import fill_calendar


def needs_review() -> Column:
    """Return a predicate for events that need manual review: bucketed manually or assigned to the review bucket."""
    return (col("bucket_placement_method") == "Manual") | (
        col("bucket_name") == "Review"
    )


def daily_review_intake(events: DataFrame) -> DataFrame:
    """Count event rows, review rows and distinct review items for every day from the first event to the last."""
    counts = {
        "event_rows": F.count("*"),
        "review_rows": count_if(needs_review()),
        "review_items": count_distinct(when(needs_review(), col("line_item_id"))),
    }
    daily = (
        events.where(col("created_at").isNotNull())
        .groupBy(to_date("created_at").alias("date"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return fill_calendar(daily, list(counts)).select(
        "date",
        weekday_label("date").alias("weekday"),
        iso_weekday("date").alias("iso_dow"),
        is_business_day("date").alias("is_business_day"),
        *counts,
    )
