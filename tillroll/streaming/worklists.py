"""Worklists of cases for staff to resolve. Later records can insert, update or delete a case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import minutes_interval, slot_start
from tillroll.functions.text import deep_link
from tillroll.operators.joins import lookup_join
from tillroll.plans.receipts.lines import (
    PRODUCT_ID,
    active_terms,
    has_ocr_gap,
    line_key,
)
from tillroll.plans.receipts.ocr import confident_matches
from tillroll.plans.reviews.accuracy import first_corrections
from tillroll.plans.reviews.attempts import (
    REVIEW_ORDER,
    latest_match_per_document,
    manual_reviews,
)
from tillroll.settings import LINE_ITEM_URL_BASE
from tillroll.sources.scratch import materialize
from tillroll.streaming.batches import result_table, start
from tillroll.streaming.leaders import Ranking, top_n_changes

# Maximum time, in minutes, for an uploaded line to reach the matching queue.
_QUEUE_DEADLINE = 60


def stream_missed_matches(
    events: DataFrame, target: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per missed item with its first correction, even when reviews arrive out of order.

    For each item, state holds the earliest reviews from two distinct reviewers, tracked separately for reviews that
    selected a product and those that did not. This always includes the first correction, whoever reviewed first.
    """
    worklist = result_table(events.sparkSession, target)
    reviews = manual_reviews(events).withColumn(
        "chose", isnotnull("reviewer_id") & isnotnull("matched_product_id")
    )
    ranking = Ranking(
        ["line_item_id", "chose"], REVIEW_ORDER, count=2, distinct_in=["reviewer_id"]
    )

    def process_batch(changes: DataFrame, batch: str) -> None:
        retracted_keys = (
            changes.where(col("sign") < 0).select("line_item_id").distinct()
        )
        worklist.replace_keys(
            first_corrections(changes.where(col("sign") > 0)),
            ["line_item_id"],
            batch,
            withdraw=retracted_keys,
        )

    return start(
        top_n_changes(reviews, ranking), "update", process_batch, target, interval
    )


def stream_ocr_gaps(
    events: DataFrame,
    receipts: DataFrame,
    rebate_products: DataFrame,
    target: str,
    *,
    line_item_url_base: str = LINE_ITEM_URL_BASE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per confidently matched, eligible document whose line has a zero amount.

    Receipts and enrolled products are read once, when the job starts.
    """
    worklist = result_table(events.sparkSession, target)
    latest_matches = latest_match_per_document(
        events.where(col("document_id").isNotNull())
    )
    gap_lines = materialize(
        receipts.where(has_ocr_gap()).select("line_item_guid").distinct(), "gap-lines"
    )
    eligible_products = materialize(
        active_terms(rebate_products).distinct(), "eligible-products"
    )
    line_item_url = deep_link(line_item_url_base, "line_item_guid").alias(
        "line_item_url"
    )

    def process_batch(documents: DataFrame, batch: str) -> None:
        gap_matches = lookup_join(
            confident_matches(documents), gap_lines, "line_item_guid", "left_semi"
        )
        cases = lookup_join(gap_matches, eligible_products, PRODUCT_ID, "left_semi")
        updates = cases.select(
            "document_id", "line_item_guid", line_item_url, PRODUCT_ID, "matched_at"
        )
        worklist.replace_keys(updates, ["document_id"], batch, withdraw=documents)

    return start(latest_matches, "update", process_batch, target, interval)


def stream_unqueued_lines(
    receipts: DataFrame, events: DataFrame, target: str, *, interval: str | None = None
) -> StreamingQuery:
    """Track uploads with no matching event in the following hour. Both inputs are streams, and either may lag.

    The hour after an upload spans the rest of its clock hour and the start of the next. State per line and clock hour
    therefore holds its uploads, its last event and the next hour's first event. Batches do not read any stored table.
    """
    worklist = result_table(receipts.sparkSession, target)
    upload_keys = ["line_key", "uploaded_at"]
    max_delay = minutes_interval(_QUEUE_DEADLINE)
    upload_times = receipts.select(line_key(), "uploaded_at").dropna()
    event_times = events.select(
        line_key("parsed_document.origin_entity_id"), "created_at"
    ).dropna()
    event_hour = slot_start("created_at", _QUEUE_DEADLINE)
    combined = upload_times.withColumn(
        "hour", slot_start("uploaded_at", _QUEUE_DEADLINE)
    ).unionByName(
        event_times.withColumn(
            "hour", explode(array(event_hour, event_hour - max_delay))
        ),
        allowMissingColumns=True,
    )
    hourly_state = combined.groupBy("line_key", "hour").agg(
        collect_set("uploaded_at").alias("uploads"),
        F.max(when(event_hour == col("hour"), col("created_at"))).alias("last_event"),
        F.min(when(event_hour > col("hour"), col("created_at"))).alias("next_event"),
    )

    def process_batch(updated_state: DataFrame, batch: str) -> None:
        uploads = updated_state.withColumn("uploaded_at", explode("uploads"))
        with_deadline = uploads.withColumn("deadline", col("uploaded_at") + max_delay)
        is_on_time = (col("last_event") >= col("uploaded_at")) | (
            col("next_event") <= col("deadline")
        )
        unqueued = with_deadline.where(~is_on_time.eqNullSafe(True)).select(
            *upload_keys, "deadline"
        )
        worklist.replace_keys(
            unqueued, upload_keys, batch, withdraw=with_deadline.where(is_on_time)
        )

    return start(hourly_state, "update", process_batch, target, interval)
