"""Running counts for dashboards, deduplicated in Spark's state store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import Period, slot_start
from tillroll.functions.text import as_text
from tillroll.operators.joins import semi_join
from tillroll.plans.rebates.status import rebate_status
from tillroll.plans.reviews.productivity import (
    progress_to_goal,
    resolve_roster,
    team_activity,
)
from tillroll.plans.workload.intake import needs_review
from tillroll.settings import DAILY_GOAL, Roster
from tillroll.sources.schemas import SCHEMAS
from tillroll.streaming.batches import deduplicate_stream, result_table, start
from tillroll.streaming.leaders import Ranking, top_n_changes


def live_productivity(
    events: DataFrame,
    accounts: DataFrame,
    target: str,
    *,
    roster: Roster,
    month: date,
    daily_goal: int = DAILY_GOAL,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each roster analyst's distinct item count for one month and their progress toward the monthly goal.

    State holds that month's (analyst, item) pairs, so use a new target for each month or roster.
    """
    dashboard = result_table(events.sparkSession, target)
    team = resolve_roster(accounts, roster)
    month_activity = team_activity(events, team).where(
        Period.month_of(month).contains("matched_at")
    )

    def process_batch(new_items: DataFrame, batch: str) -> None:
        counts = new_items.select("reviewer_id", lit(1).alias("count"))
        if dashboard.exists():
            counts = counts.union(
                dashboard.read().select(as_text("user_id"), "mtd_total")
            )
        totals = counts.groupBy("reviewer_id").agg(F.sum("count").alias("count"))
        dashboard.publish(progress_to_goal(team, totals, month, daily_goal), batch)

    return start(
        deduplicate_stream(month_activity.select("reviewer_id", "line_item_id")),
        "update",
        process_batch,
        target,
        interval,
    )


def stream_review_intake(
    events: DataFrame, target: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of distinct events, and of those that need review, per clock hour and bucket."""
    dashboard = result_table(events.sparkSession, target)
    keys = ["hour_start", "bucket_name"]
    hourly_events = events.where(col("created_at").isNotNull()).select(
        "event_id",
        slot_start("created_at", 60).alias("hour_start"),
        "bucket_name",
        needs_review().alias("review"),
    )

    def process_batch(new_events: DataFrame, batch: str) -> None:
        counts = new_events.groupBy(*keys).agg(
            count("*").alias("event_count"), count_if("review").alias("review_count")
        )
        if dashboard.exists():
            combined = counts.union(
                semi_join(dashboard.read(), new_events, keys, match_nulls=True)
            )
            counts = combined.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in ("event_count", "review_count"))
            )
        dashboard.replace_keys(counts, keys, batch)

    return start(
        deduplicate_stream(hourly_events), "update", process_batch, target, interval
    )


def stream_rebate_status(
    rebates: DataFrame, target: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain rebate counts per supplier and status, using the latest synced record for each rebate.

    A newer record decrements the rebate's previous group and increments its new group, avoiding a full recount.
    """
    dashboard = result_table(rebates.sparkSession, target)
    columns = list(SCHEMAS["rebates"])
    latest_first = Ranking(["rebate_id"], ["synced_at", *columns], descending=True)

    def process_batch(changes: DataFrame, batch: str) -> None:
        deltas = changes.select(
            "supplier_id", rebate_status(), col("sign").alias("rebate_count")
        )
        grouped = deltas.union(dashboard.read_or_empty(deltas)).groupBy(
            "supplier_id", "rebate_status"
        )
        dashboard.publish(
            grouped.agg(F.sum("rebate_count").alias("rebate_count")).where(
                "rebate_count > 0"
            ),
            batch,
        )

    return start(
        top_n_changes(rebates.select(*columns), latest_first),
        "update",
        process_batch,
        target,
        interval,
    )
