"""Detect and count missing or invalid OCR amounts, and suggest replacement values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tillroll.functions.numbers import parse_amount
from tillroll.functions.text import deep_link, is_blank
from tillroll.operators.joins import semi_join, lookup_join
from tillroll.operators.ordering import exact_medians
from tillroll.plans.receipts.lines import (
    PRODUCT_ID,
    active_terms,
    has_ocr_gap,
    with_store,
)
from tillroll.plans.reviews.attempts import AUTOMATIC, latest_match_per_document
from tillroll.settings import LINE_ITEM_URL_BASE
from tillroll.sources.scratch import materialize

FULL_CONFIDENCE = 100


def validate_receipt_amounts(receipts: DataFrame) -> DataFrame:
    """Parse each receipt row's amounts and add a `verdict`: 'zero', 'unreadable', 'missing' or 'ok'."""
    parsed = receipts.withColumns(
        {f"{name}_value": parse_amount(name) for name in ("quantity", "unit_cost")}
    )
    quantity = col("quantity_value")
    cost = col("unit_cost_value")
    is_unparseable = (quantity.isNull() & ~is_blank("quantity")) | (
        cost.isNull() & ~is_blank("unit_cost")
    )
    verdict = (
        when((quantity == 0) | (cost == 0), "zero")
        .when(is_unparseable, "unreadable")
        .when(quantity.isNull() | cost.isNull(), "missing")
        .otherwise("ok")
    )
    return parsed.withColumn("verdict", verdict)


def confident_matches(latest_matches: DataFrame) -> DataFrame:
    """Return documents that skip manual review because their latest attempt is automatic at full confidence."""
    is_confident = (col("match_type") == AUTOMATIC) & (
        col("top_confidence_score") == FULL_CONFIDENCE
    )
    return latest_matches.where(is_confident).withColumnRenamed(
        "origin_entity_id", "line_item_guid"
    )


def ocr_gaps(
    events: DataFrame,
    receipts: DataFrame,
    catalog: DataFrame,
    rebate_products: DataFrame,
    *,
    line_item_url_base: str = LINE_ITEM_URL_BASE,
) -> DataFrame:
    """Return confidently matched, rebate-eligible lines with a zero amount, each with a correction URL.

    The output is not deduplicated: a line appears once per document, receipt row and active term. Existing
    rebates are not checked; use `missing_rebates` for that.
    """
    receipt_columns = ["line_item_title", "uploaded_at", "purchased_at", "customer_id"]
    product_columns = ["manufacturer_part_number", "manufacturer_product_name", "upc"]
    documents = confident_matches(latest_match_per_document(events)).select(
        "line_item_guid", PRODUCT_ID
    )
    gaps = documents.join(
        receipts.where(has_ocr_gap()).select("line_item_guid", *receipt_columns),
        "line_item_guid",
    )
    products = catalog.select(col("product_uuid").alias(PRODUCT_ID), *product_columns)
    terms = lookup_join(active_terms(rebate_products), products, PRODUCT_ID)
    url = deep_link(line_item_url_base, "line_item_guid").alias("line_item_url")
    return gaps.join(terms, PRODUCT_ID).select(
        "line_item_guid", url, *receipt_columns, *product_columns
    )


def ocr_gap_rates(receipts: DataFrame, spellings: DataFrame | None = None) -> DataFrame:
    """Compute the count and rate of distinct receipt rows with a zero quantity or cost per store and upload channel."""
    has_gap = col("verdict") == "zero"
    is_confident = col("product_match_confidence_score") == FULL_CONFIDENCE
    return (
        with_store(validate_receipt_amounts(receipts.distinct()), spellings)
        .groupBy("store", "source_system")
        .agg(
            count("*").alias("line_rows"),
            count_if(col("quantity_value") == 0).alias("zero_quantity"),
            count_if(col("unit_cost_value") == 0).alias("zero_cost"),
            count_if(has_gap).alias("gap_rows"),
            count_if(has_gap & is_confident).alias("confident_gap_rows"),
        )
        .withColumn("gap_rate", col("gap_rows") / col("line_rows"))
    )


def ocr_gap_repair_hints(
    receipts: DataFrame, spellings: DataFrame | None = None
) -> DataFrame:
    """Suggest a cost for each matched zero-cost line: the product's store median, falling back to its overall median.

    Medians are computed only for the keys these lines need. A null store represents all stores.
    """
    group_keys = [PRODUCT_ID, "store"]
    cost = parse_amount("unit_cost").alias("cost")
    matched = receipts.where(col(PRODUCT_ID).isNotNull())
    unpriced = with_store(matched.where(cost == 0), spellings)
    gaps = materialize(
        unpriced.select("line_item_guid", *group_keys).distinct(), "gaps"
    )
    priced = with_store(matched.where(cost > 0).distinct(), spellings)
    store_rollup = explode(array_distinct(array("store", lit(None)))).alias("store")
    costs = priced.select(PRODUCT_ID, cost, store_rollup)
    relevant_costs = semi_join(
        costs, gaps.select(PRODUCT_ID, store_rollup), group_keys, match_nulls=True
    )
    medians = materialize(exact_medians(relevant_costs, group_keys, "cost"), "medians")

    def hint_struct(basis: str) -> Column:
        return struct(lit(basis).alias("basis"), "count", "median").alias(f"by_{basis}")

    joined = lookup_join(
        gaps, medians.select(*group_keys, hint_struct("store")), group_keys
    )
    joined = lookup_join(
        joined,
        medians.where(col("store").isNull()).select(PRODUCT_ID, hint_struct("product")),
        PRODUCT_ID,
    )
    best_hint = coalesce("by_store", "by_product")
    return joined.select(
        "line_item_guid",
        *group_keys,
        coalesce(best_hint["basis"], lit("none")).alias("basis"),
        coalesce(best_hint["count"], lit(0)).alias("evidence_rows"),
        best_hint["median"].alias("suggested_unit_cost"),
    )


def unit_cost_outliers(
    receipts: DataFrame, *, factor: float = 20, min_lines: int = 3
) -> DataFrame:
    """Return matched lines costing at least `factor` times their product's median, e.g. from a lost decimal point.

    These lines pass every other check and inflate their rebates. A product is checked only if it has at least
    `min_lines` distinct (line, positive cost) pairs.
    """
    costs = receipts.select(
        "line_item_guid", PRODUCT_ID, parse_amount("unit_cost").alias("unit_cost")
    )
    priced = materialize(
        costs.where(col(PRODUCT_ID).isNotNull() & (col("unit_cost") > 0)).distinct(),
        "priced",
    )
    medians = exact_medians(priced, [PRODUCT_ID], "unit_cost").where(
        col("count") >= min_lines
    )
    outliers = lookup_join(priced, medians, PRODUCT_ID, "inner").where(
        col("unit_cost") >= col("median") * factor
    )
    return outliers.withColumnsRenamed(
        {"count": "priced_lines", "median": "median_unit_cost"}
    )
