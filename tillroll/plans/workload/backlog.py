"""Backlog metrics for items awaiting their first manual review.

Items are aggregated by day before running totals are computed, so window functions process one row per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    desc,
    explode,
    least,
    lit,
    posexplode,
    to_date,
    when,
)

from tillroll.functions.dates import Period, date_or_today
from tillroll.operators.timeseries import fill_calendar, weekday_mean, weekday_totals
from tillroll.plans.reviews.attempts import explode_attempts, is_manual
from tillroll.plans.workload.intake import needs_review
from tillroll.settings import HISTORY_DAYS, HORIZON_DAYS


def queue_intervals(events: DataFrame) -> DataFrame:
    """Return the date each item first needed review (`opened_on`) and its first review on or after it (`closed_on`)."""
    item_events = events.where(col("line_item_id").isNotNull())
    opened_items = (
        item_events.where(needs_review() & col("created_at").isNotNull())
        .groupBy("line_item_id")
        .agg(to_date(F.min("created_at")).alias("opened_on"))
    )
    reviews = explode_attempts(item_events, ["match_type"]).where(is_manual())
    review_days = reviews.select(
        "line_item_id", to_date("matched_at").alias("day")
    ).distinct()
    return (
        opened_items.join(review_days, "line_item_id", "left")
        .groupBy("line_item_id", "opened_on")
        .agg(F.min(when(col("day") >= col("opened_on"), col("day"))).alias("closed_on"))
    )


def review_backlog_daily(events: DataFrame) -> DataFrame:
    """Return daily opened, closed and backlog counts, plus the age in days of the oldest open item."""
    cohorts = queue_intervals(events).groupBy("opened_on", "closed_on").count()
    transitions = cohorts.select(
        "*", posexplode(array("opened_on", "closed_on")).alias("side", "date")
    )
    is_closure = col("side") == 1
    daily = (
        transitions.where(col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.sum(when(~is_closure, col("count"))).alias("opened"),
            F.sum(when(is_closure, col("count"))).alias("closed"),
            F.min(when(is_closure, col("opened_on"))).alias("oldest_closed"),
            F.min(when(col("closed_on").isNull(), col("opened_on"))).alias(
                "oldest_never_closed"
            ),
        )
    )
    # If a day ends with a backlog, the oldest open item is the oldest one that closes later or never closes.
    running_window = Window.orderBy("date")
    future_window = Window.orderBy(desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    oldest_date = least(
        F.min("oldest_closed").over(future_window),
        F.min("oldest_never_closed").over(running_window),
    )
    backlog = F.sum(col("opened") - col("closed")).over(running_window)
    return (
        fill_calendar(daily, ["opened", "closed"])
        .select(
            "date",
            "opened",
            "closed",
            backlog.alias("backlog"),
            when(backlog > 0, datediff("date", oldest_date)).alias("oldest_open_days"),
        )
        .orderBy("date")
    )


def backlog_projection(
    events: DataFrame,
    *,
    as_of: date | None = None,
    history_days: int = HISTORY_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Project the daily backlog, assuming opened and closed counts stay at their weekday means."""
    as_of = date_or_today(events.sparkSession, as_of)
    history = Period.before(as_of, history_days)
    horizon = Period.starting(as_of, horizon_days)
    opened_count, closed_count = (
        count_if(col(date_col) < lit(as_of)) for date_col in ("opened_on", "closed_on")
    )
    summary = queue_intervals(events).agg(
        (opened_count - closed_count).alias("start"),
        weekday_totals("opened_on", history).alias("openings"),
        weekday_totals("closed_on", history).alias("closings"),
    )
    daily_forecast = summary.withColumn("date", explode(horizon.dates())).select(
        "date",
        "start",
        F.round(weekday_mean("openings", "date", history))
        .cast("long")
        .alias("expected_opened"),
        F.round(weekday_mean("closings", "date", history))
        .cast("long")
        .alias("expected_closed"),
    )
    # The backlog cannot be negative, so subtract the balance's running minimum whenever that minimum is below zero.
    running_window = Window.orderBy("date")
    balance = col("start") + F.sum(
        col("expected_opened") - col("expected_closed")
    ).over(running_window)
    projected = col("balance") - least(F.min("balance").over(running_window), lit(0))
    return daily_forecast.withColumn("balance", balance).select(
        "date",
        "expected_opened",
        "expected_closed",
        projected.alias("projected_backlog"),
    )
