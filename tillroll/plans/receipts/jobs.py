"""Receipt jobs that read from a directory of tables or from named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.plans.receipts import ocr, recovery, stores, timeline
from tillroll.settings import EXAMPLE, Settings
from tillroll.sources.quarantine import store_with_quarantine
from tillroll.sources.scratch import output_folder
from tillroll.sources.tables import Inputs, read_table, read_tables


def validate_receipt_amounts(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Write valid lines with parsed amounts, and quarantine the rest with their raw text."""
    lines = ocr.validate_receipt_amounts(read_table(spark, inputs, "receipt_lines"))
    path = output_folder(spark, settings.output_dir, "receipt_lines")
    stored_lines = store_with_quarantine(lines, col("verdict") == "ok", path)
    return stored_lines.select(
        "line_item_guid", "quantity_value", "unit_cost_value", "verdict"
    )


def ocr_gaps(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """List confidently matched, rebate-eligible lines whose quantity or cost OCR read as zero."""
    tables = read_tables(
        spark,
        inputs,
        "review_events",
        "receipt_lines",
        "product_catalog",
        "rebate_products",
    )
    return ocr.ocr_gaps(*tables, line_item_url_base=settings.line_item_url_base)


def ocr_gap_rates(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Report how often OCR misses amounts, by store and upload channel."""
    return ocr.ocr_gap_rates(*_read_receipts_and_spellings(spark, inputs, settings))


def ocr_gap_repair_hints(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Suggest a unit cost for each matched line whose cost OCR missed."""
    return ocr.ocr_gap_repair_hints(
        *_read_receipts_and_spellings(spark, inputs, settings)
    )


def store_name_spellings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Map OCR misspellings of store names to one canonical name per store."""
    return stores.store_name_spellings(read_table(spark, inputs, "receipt_lines"))


def receipt_line_timeline(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build a timeline of upload, matching, claim and rebate status events for each receipt line."""
    table_names = (
        "receipt_lines",
        "review_events",
        "supplier_line_items",
        "rebate_line_links",
        "rebate_status_history",
    )
    return timeline.receipt_line_timeline(*read_tables(spark, inputs, *table_names))


def unit_cost_outliers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find costs far above their product's median, such as those whose decimal point OCR dropped."""
    return ocr.unit_cost_outliers(read_table(spark, inputs, "receipt_lines"))


def unmatched_line_recovery(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Suggest products for unmatched lines using the identifier printed on the receipt."""
    return recovery.unmatched_line_recovery(
        *read_tables(spark, inputs, "receipt_lines", "product_catalog")
    )


def brand_onboarding_priority(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank brands by how many unmatched lines would be resolved by adding their vendor products to the catalog."""
    tables = read_tables(
        spark, inputs, "receipt_lines", "vendor_products", "product_catalog"
    )
    return recovery.brand_onboarding_priority(*tables)


def approx_frequent_unmatched(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the most frequent unmatched titles, as candidates for a rule or a catalog entry."""
    return recovery.frequent_unmatched_titles(
        read_table(spark, inputs, "receipt_lines")
    )


def approx_title_matches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Suggest catalog products for unmatched lines by fuzzy matching titles to product names."""
    return recovery.title_matches(
        *read_tables(spark, inputs, "receipt_lines", "product_catalog")
    )


def _read_receipts_and_spellings(
    spark: SparkSession, inputs: Inputs, settings: Settings
) -> tuple[DataFrame, DataFrame | None]:
    receipts = read_table(spark, inputs, "receipt_lines")
    return receipts, (
        stores.store_name_spellings(receipts)
        if settings.merge_store_spellings
        else None
    )
