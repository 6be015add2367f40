"""Match receipt lines to the rebates that claim them.

A rebate claims a receipt line if it is linked to a supplier line whose latest version references that line.
The join key is `line_key`, the line's trimmed, lowercased GUID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tillroll.functions.dates import week_start
from tillroll.functions.numbers import parse_amount
from tillroll.functions.text import decode_enum
from tillroll.operators.joins import anti_join, semi_join, lookup_join
from tillroll.plans.rebates.status import PAID_STATUS, REFUSED_STATUSES, rebate_status
from tillroll.plans.rebates.syncs import (
    LINE_ID,
    VERSION_ORDER,
    current_lines,
    current_rebates,
)
from tillroll.plans.receipts.lines import (
    PRODUCT_ID,
    active_terms,
    has_ocr_gap,
    line_key,
    with_eligibility,
)
from tillroll.plans.reviews.accuracy import first_review_outcomes
from tillroll.plans.reviews.attempts import manual_reviews

# Why a claim is unsupported, keyed by the number of checks its line passes.
_UNSUPPORTED_REASONS = {
    0: "no_receipt",
    1: "unmatched",
    2: "not_eligible",
    3: "ocr_gap",
}


def linked_lines(links: DataFrame, line_versions: DataFrame) -> DataFrame:
    """Return distinct links with the `line_key` and `line_item_id` of the latest supplier line version."""
    latest_lines = current_lines(line_versions.select(LINE_ID, *VERSION_ORDER)).select(
        LINE_ID,
        line_key("external_line_item_guid"),
        col("external_line_item_id").alias("line_item_id"),
    )
    return lookup_join(
        links.select("rebate_id", LINE_ID).distinct(), latest_lines, LINE_ID, "inner"
    )


def duplicate_rebate_claims(rebates: DataFrame, rebate_lines: DataFrame) -> DataFrame:
    """Return receipt lines claimed by two or more rebates, regardless of status or tenant."""
    claims = semi_join(
        rebate_lines.where(col("line_key").isNotNull()), rebates, "rebate_id"
    )
    claims_per_line = claims.groupBy("line_key").agg(
        count_distinct("rebate_id").alias("rebate_count"),
        count_distinct(LINE_ID).alias("supplier_lines"),
        F.min("rebate_id").alias("first_rebate_id"),
        F.max("rebate_id").alias("last_rebate_id"),
    )
    return claims_per_line.where(col("rebate_count") > 1)


def missing_rebates(
    rebates: DataFrame,
    rebate_lines: DataFrame,
    receipts: DataFrame,
    rebate_products: DataFrame,
) -> DataFrame:
    """Return unclaimed lines with an eligible product, flagging OCR gaps as a possible cause."""
    receipt_rows = receipts.select(
        line_key(), PRODUCT_ID, "uploaded_at", has_ocr_gap().alias("has_ocr_gap")
    )
    eligible_lines = (
        semi_join(
            receipt_rows.where(col("line_key").isNotNull()),
            active_terms(rebate_products),
            PRODUCT_ID,
        )
        .groupBy("line_key", PRODUCT_ID)
        .agg(
            F.min("uploaded_at").alias("uploaded_at"),
            bool_or("has_ocr_gap").alias("has_ocr_gap"),
        )
    )
    return anti_join(
        eligible_lines, semi_join(rebate_lines, rebates, "rebate_id"), "line_key"
    )


def unsupported_rebate_claims(
    rebates: DataFrame,
    rebate_lines: DataFrame,
    receipts: DataFrame,
    rebate_products: DataFrame,
) -> DataFrame:
    """Return claims that no receipt row supports, with the `reason`. Refused rebates are excluded.

    A row supports a claim if its product has an active term and neither of its amounts is zero.
    For a line with several rows, the row that passes the most checks is used.
    """
    receipt_rows = with_eligibility(
        receipts.select(line_key(), PRODUCT_ID, has_ocr_gap().alias("has_gap")),
        rebate_products,
    )
    checks_passed = (
        when(col(PRODUCT_ID).isNull(), 1)
        .when(~col("eligible"), 2)
        .when(col("has_gap"), 3)
    )
    line_checks = receipt_rows.groupBy("line_key").agg(
        F.max(checks_passed.otherwise(len(_UNSUPPORTED_REASONS))).alias("passed")
    )
    non_refused = current_rebates(rebates).where(
        col("status_enum").isNull() | ~col("status_enum").isin(*REFUSED_STATUSES)
    )
    unsupported = (
        lookup_join(rebate_lines, line_checks, "line_key")
        .fillna({"passed": 0})
        .where(col("passed") < len(_UNSUPPORTED_REASONS))
    )
    reason = decode_enum("passed", _UNSUPPORTED_REASONS).alias("reason")
    return lookup_join(unsupported, non_refused, "rebate_id", "inner").select(
        "rebate_id", "supplier_id", rebate_status(), LINE_ID, "line_key", reason
    )


def receipt_to_rebate_funnel(
    rebates: DataFrame,
    rebate_lines: DataFrame,
    receipts: DataFrame,
    rebate_products: DataFrame,
) -> DataFrame:
    """Count lines per upload week at each funnel stage: uploaded, matched, eligible, claimed and paid."""
    receipt_rows = receipts.select(line_key(), PRODUCT_ID, "uploaded_at").where(
        col("line_key").isNotNull()
    )
    lines = (
        with_eligibility(receipt_rows, rebate_products)
        .groupBy("line_key")
        .agg(
            week_start(F.min("uploaded_at")).alias("upload_week"),
            (count(PRODUCT_ID) > 0).alias("matched"),
            bool_or("eligible").alias("eligible"),
        )
    )
    latest_statuses = rebates.groupBy("rebate_id").agg(
        F.max(struct("synced_at", "status_enum")).alias("newest")
    )
    claims = (
        lookup_join(rebate_lines, latest_statuses, "rebate_id", "inner")
        .groupBy("line_key")
        .agg(bool_or(col("newest.status_enum").eqNullSafe(PAID_STATUS)).alias("paid"))
    )
    return (
        lines.join(claims, "line_key", "left")
        .groupBy("upload_week")
        .agg(
            count("*").alias("uploaded"),
            count_if("matched").alias("matched"),
            count_if("eligible").alias("eligible"),
            count_if(col("eligible") & col("paid").isNotNull()).alias("claimed"),
            count_if(col("eligible") & col("paid")).alias("paid"),
        )
    )


def supplier_purchase_report(
    rebates: DataFrame, rebate_lines: DataFrame, receipts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate purchases by supplier and product, counting each distinct receipt row once per claiming supplier.

    Receipt rows are pre-aggregated by line, product and customer before the join fans them out to suppliers.
    """
    rebate_suppliers = rebates.select("rebate_id", "supplier_id").distinct()
    line_suppliers = (
        lookup_join(rebate_lines, rebate_suppliers, "rebate_id", "inner")
        .select("line_key", "supplier_id")
        .distinct()
    )
    quantity = parse_amount("quantity")
    cost = parse_amount("unit_cost")
    spend = when((quantity > 0) & (cost > 0), quantity * cost)
    purchases = (
        receipts.distinct()
        .select(line_key(), PRODUCT_ID, "customer_id", spend.alias("spend"))
        .groupBy("line_key", PRODUCT_ID, "customer_id")
        .agg(
            count("*").alias("line_rows"),
            count("spend").alias("priced_rows"),
            F.sum("spend").alias("spend"),
        )
    )
    metrics = {
        "line_rows": F.sum("line_rows"),
        "customers": count_distinct("customer_id"),
        "priced_rows": F.sum("priced_rows"),
        "spend": coalesce(F.sum("spend"), lit(0.0)),
    }
    totals = (
        lookup_join(purchases, line_suppliers, "line_key", "inner")
        .groupBy("supplier_id", PRODUCT_ID)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    product_names = catalog.select(
        col("product_uuid").alias(PRODUCT_ID), "manufacturer_product_name"
    )
    return lookup_join(totals, product_names, PRODUCT_ID).select(
        "supplier_id", PRODUCT_ID, "manufacturer_product_name", *metrics
    )


def missed_match_rebate_impact(
    rebates: DataFrame, rebate_lines: DataFrame, events: DataFrame
) -> DataFrame:
    """Count each reviewer's missed items and the claims that depend on those items having been corrected."""
    missed_items = (
        first_review_outcomes(manual_reviews(events))
        .where("missed")
        .select("line_item_id", "reviewer_id")
    )
    impact = (
        lookup_join(
            semi_join(rebate_lines, rebates, "rebate_id"),
            missed_items,
            "line_item_id",
            "inner",
        )
        .groupBy("reviewer_id")
        .agg(
            count_distinct("line_item_id").alias("claimed_items"),
            count_distinct("rebate_id").alias("rebate_count"),
        )
    )
    missed_counts = missed_items.groupBy("reviewer_id").agg(
        count("*").alias("missed_items")
    )
    return missed_counts.join(impact, "reviewer_id", "left").fillna(
        0, ["claimed_items", "rebate_count"]
    )
