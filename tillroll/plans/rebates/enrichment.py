"""Build the operations view: rebates enriched with the details staff need to investigate them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillroll.functions.text import decode_enum, deep_link, lower_trim
from tillroll.operators.joins import left_join_many, lookup_join
from tillroll.plans.rebates.status import (
    STATUS_LABELS,
    submission_lag,
    with_supplier_name,
)
from tillroll.plans.rebates.syncs import LINE_ID, VERSION_ORDER, current_lines
from tillroll.settings import LINE_ITEM_URL_BASE, REBATE_URL_BASE


@dataclass(frozen=True)
class RebateSources:
    """Source tables for the operations view."""

    rebates: DataFrame
    links: DataFrame
    line_versions: DataFrame
    receipts: DataFrame
    suppliers: DataFrame

    TABLES = (
        "rebates",
        "rebate_line_links",
        "supplier_line_items",
        "receipt_lines",
        "rebate_suppliers",
    )


def enrich_rebates(
    sources: RebateSources,
    *,
    line_item_url_base: str = LINE_ITEM_URL_BASE,
    rebate_url_base: str = REBATE_URL_BASE,
) -> DataFrame:
    """Left join each rebate row to its linked lines and their receipt rows, keeping all rebate columns.

    The latest version of each line is joined to receipts on the trimmed, lowercased GUID. Unmatched
    rebates are kept with nulls. Duplicate rebate, link or receipt rows fan out in the joins.
    """
    receipt_columns = {
        "global_product_catalog_id": "global_product_catalog_id",
        "receipt_source": "source_system",
        "customer_id": "customer_id",
        "line_item_title": "line_item_title",
        "product_match_confidence_score": "product_match_confidence_score",
        "sku": "sku",
        "ocr_vendor_name": "ocr_vendor_name",
    }
    # Pack the rebate columns into a struct to avoid name collisions with joined columns.
    rebates = sources.rebates.select(
        struct("*").alias("rebate"),
        "rebate_id",
        "supplier_id",
        submission_lag().alias("lag"),
    )
    latest_lines = current_lines(sources.line_versions.select(LINE_ID, *VERSION_ORDER))
    lines = latest_lines.withColumn("guid", lower_trim("external_line_item_guid"))
    receipts = sources.receipts.select(
        lower_trim("line_item_guid").alias("guid"),
        *(col(source).alias(name) for name, source in receipt_columns.items()),
    )
    linked_rebates = left_join_many(
        rebates, sources.links.select("rebate_id", LINE_ID), "rebate_id"
    )
    joined = left_join_many(
        lookup_join(linked_rebates, lines, LINE_ID), receipts, "guid"
    )
    return with_supplier_name(joined, sources.suppliers).select(
        "rebate.*",
        "external_line_item_guid",
        "external_line_item_id",
        deep_link(line_item_url_base, "external_line_item_guid").alias("line_item_url"),
        deep_link(rebate_url_base, "rebate_id").alias("rebate_url"),
        decode_enum("rebate.status_enum", STATUS_LABELS).alias("rebate_status_label"),
        "supplier_name",
        col("rebate.tenant_id").alias("rebate_tenant_id"),
        col("rebate.synced_at").alias("rebate_synced_at"),
        col("synced_at").alias("line_item_synced_at"),
        *receipt_columns,
        col("lag").alias("days_between_created_and_submitted"),
    )
