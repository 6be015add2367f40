"""Combine events from all systems into a chronological timeline per receipt line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, asc_nulls_last, col, inline, lit

from tillroll.operators.joins import semi_join, lookup_join
from tillroll.operators.ordering import number_rows, with_running_total
from tillroll.plans.rebates.status import rebate_status
from tillroll.plans.rebates.syncs import LINE_ID, VERSION_ORDER, current_lines
from tillroll.plans.receipts.lines import line_key

STAGES = ["uploaded", "queued", "attempt", "claimed", "status"]
_TIMELINE_COLUMNS = ["happened_at", "stage", "ref_id", "detail", "matched_product_id"]


def receipt_line_timeline(
    receipts: DataFrame,
    events: DataFrame,
    line_versions: DataFrame,
    links: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Return each line's distinct uploads, queue events, match attempts, claims and rebate statuses, numbered by `step`.

    `ref_id` identifies the related customer, event, reviewer, supplier line or rebate. Null timestamps sort last.
    Steps are numbered over range partitions, so a line with a very large history is spread across tasks.
    """

    def to_entries(
        df: DataFrame,
        stage: str,
        time_col: str,
        ref_col: str,
        detail: Column | str,
        product_col: str = "",
    ) -> DataFrame:
        columns = (
            time_col,
            lit(STAGES.index(stage)),
            ref_col,
            detail,
            product_col or lit(None),
        )
        return df.select("line_key", *columns).toDF("line_key", *_TIMELINE_COLUMNS)

    uploads = receipts.withColumn("line_key", line_key())
    queue_events = events.withColumn(
        "line_key", line_key("parsed_document.origin_entity_id")
    )
    attempts = queue_events.select("line_key", inline(array_compact("match_attempts")))
    lines = current_lines(line_versions.select(LINE_ID, *VERSION_ORDER))
    claimed_lines = lines.withColumn(
        "line_key", line_key("external_line_item_guid")
    ).dropna(subset="line_key")
    claims = (
        lookup_join(links, claimed_lines, LINE_ID, "inner")
        .select("line_key", "rebate_id")
        .distinct()
    )
    statuses = claims.join(
        history.select("rebate_id", "changed_at", "status_enum").distinct(), "rebate_id"
    )
    stage_entries = [
        to_entries(uploads, "uploaded", "uploaded_at", "customer_id", "source_system"),
        to_entries(queue_events, "queued", "created_at", "event_id", "bucket_name"),
        to_entries(
            attempts,
            "attempt",
            "matched_at",
            "reviewer_id",
            "match_type",
            "matched_product_id",
        ),
        to_entries(claimed_lines, "claimed", "synced_at", LINE_ID, lit(None)),
        to_entries(statuses, "status", "changed_at", "rebate_id", rebate_status()),
    ]
    entries = semi_join(
        reduce(DataFrame.union, stage_entries).distinct(), uploads, "line_key"
    )
    numbered = number_rows(
        entries, ["line_key", *map(asc_nulls_last, _TIMELINE_COLUMNS)]
    )
    return with_running_total(numbered, ["line_key"], lit(1)).select(
        "line_key",
        col("running").cast("int").alias("step"),
        lit(STAGES)[col("stage")].alias("stage"),
        *(name for name in _TIMELINE_COLUMNS if name != "stage"),
    )
