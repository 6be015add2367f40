"""Sessionization of reviewer activity.

Attempts are bucketed into time slots as long as the session gap, so all of a reviewer's attempts in
one slot belong to the same session. Sessions are merged from slots rather than individual attempts, so the size of
a reviewer's window partition is bounded by the days in the batch, even when the data is skewed toward that reviewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import (
    collect_distinct_dates,
    minutes_interval,
    slot_start,
)
from tillroll.operators.joins import semi_join
from tillroll.plans.reviews.attempts import explode_attempts, is_manual
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize
from tillroll.sources.stored_table import StoredTable
from tillroll.streaming.batches import result_table, start

# Maximum inactivity gap within a session, in minutes (inclusive).
_SESSION_GAP_MINUTES = 30
_SESSION_KEY = ("reviewer_id", "session_start", "session_end")


def stream_review_sessions(
    events: DataFrame, target: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per session with its distinct item count. A late review can extend a session or merge two.

    Sessions and items are also stored partitioned by day, so a batch reads only the partitions of affected sessions.
    """
    spark = events.sparkSession
    sessions = result_table(spark, target)
    session_index, slot_items = (
        StoredTable(spark, f"{target}/{name}", partition_by=["day"])
        for name in ("diary", "items_per_slot")
    )
    reviews = (
        explode_attempts(events, ["reviewer_id", "match_type"])
        .where(is_manual())
        .drop("match_type")
    )
    slotted_reviews = reviews.dropna(subset=["reviewer_id", "matched_at"]).withColumn(
        "slot", slot_start("matched_at", _SESSION_GAP_MINUTES)
    )
    keys = ["reviewer_id", "session_start"]

    def process_batch(new_reviews: DataFrame, batch: str) -> None:
        spans = new_reviews.groupBy("reviewer_id", "day", "slot").agg(
            F.min("matched_at").alias("session_start"),
            F.max("matched_at").alias("session_end"),
        )
        existing = semi_join(
            session_index.read_or_empty(
                spans, collect_distinct_dates(new_reviews, "day")
            ),
            new_reviews,
            ["reviewer_id", "day"],
        )
        assigned, _ = run_concurrently(
            spark,
            lambda: materialize(
                _assign_merged_sessions(existing, spans), "session-parts"
            ),
            lambda: slot_items.append(
                _repartition_by_day(new_reviews.drop("matched_at").distinct()), batch
            ),
        )
        merged = assigned.select("reviewer_id", "merged.*").distinct()
        replaced = assigned.where(~col("is_new"))
        updates = _with_item_counts(
            merged,
            slot_items.read(collect_distinct_dates(_explode_by_day(merged), "day")),
        )
        sessions.replace_keys(updates, keys, batch, withdraw=replaced)
        # Update the index last: a replayed batch must find the same sessions to replace until the result is committed.
        session_index.replace_keys(
            _repartition_by_day(_explode_by_day(merged)),
            [*keys, "day"],
            batch,
            withdraw=_explode_by_day(replaced),
        )

    return start(
        slotted_reviews.withColumn("day", to_date("slot")),
        "append",
        process_batch,
        target,
        interval,
    )


def _explode_by_day(sessions: DataFrame) -> DataFrame:
    """Explode each session into one row per `day` on which a review could extend it."""
    earliest = col("session_start") - minutes_interval(_SESSION_GAP_MINUTES)
    latest = col("session_end") + minutes_interval(_SESSION_GAP_MINUTES)
    return sessions.withColumn(
        "day", explode(sequence(to_date(earliest), to_date(latest)))
    )


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Range-partition by day, then all columns, to limit files per day while spreading large days across tasks."""
    return df.repartitionByRange(
        df.sparkSession.sparkContext.defaultParallelism, "day", *df.columns
    )


def _assign_merged_sessions(existing: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return the new spans and the existing sessions they merge with, each tagged with its `merged` session bounds."""
    spans = (
        existing.select(*_SESSION_KEY, lit(False).alias("is_new"))
        .distinct()
        .union(new_spans.select(*_SESSION_KEY, lit(True)))
    )
    reviewer_window = Window.partitionBy("reviewer_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        reviewer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = prev_max_end.isNull() | (
        col("session_start") > prev_max_end + minutes_interval(_SESSION_GAP_MINUTES)
    )
    numbered = spans.withColumn("opens", is_session_start).withColumn(
        "number", count_if("opens").over(reviewer_window)
    )
    session_window = Window.partitionBy("reviewer_id", "number")
    merged_bounds = struct(
        F.min("session_start").over(session_window).alias("session_start"),
        F.max("session_end").over(session_window).alias("session_end"),
    )
    return numbered.withColumns(
        {"merged": merged_bounds, "changed": bool_or("is_new").over(session_window)}
    ).where("changed")


def _with_item_counts(sessions: DataFrame, slot_items: DataFrame) -> DataFrame:
    """Count the distinct `items` in the slots each session covers. Null counts as one distinct item."""
    slot_starts = sequence(
        slot_start("session_start", _SESSION_GAP_MINUTES),
        col("session_end"),
        minutes_interval(_SESSION_GAP_MINUTES),
    )
    session_slots = sessions.withColumn("slot", explode(slot_starts))
    items = (
        slot_items.join(session_slots, ["reviewer_id", "slot"])
        .select(*_SESSION_KEY, "line_item_id")
        .distinct()
    )
    return items.groupBy(*_SESSION_KEY).agg(count("*").alias("items"))
