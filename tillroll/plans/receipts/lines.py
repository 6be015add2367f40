"""Shared column expressions and transformations for receipt lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from tillroll.functions.numbers import any_zero
from tillroll.functions.text import fold_or_null
from tillroll.operators.joins import lookup_join

PRODUCT_ID = "global_product_catalog_id"


def line_key(guid_column: str = "line_item_guid") -> Column:
    """Normalize a line's GUID for use as a cross-system join key; null if blank."""
    return fold_or_null(guid_column).alias("line_key")


def normalized_store_name() -> Column:
    """Return the trimmed, lowercased store name; null if blank."""
    return fold_or_null("ocr_vendor_name").alias("store")


def with_store(receipts: DataFrame, spellings: DataFrame | None) -> DataFrame:
    """Add the normalized `store` column, using canonical names from `store_name_spellings` if provided."""
    if spellings is None:
        return receipts.withColumn("store", normalized_store_name())
    return lookup_join(
        receipts.withColumn("spelling", normalized_store_name()).drop("store"),
        spellings["spelling", "store"],
        "spelling",
    )


def has_ocr_gap() -> Column:
    """Check whether the quantity or unit cost is zero, which is how OCR reports a missed value."""
    return any_zero("quantity", "unit_cost")


def filter_unmatched(receipts: DataFrame) -> DataFrame:
    """Return receipt rows with no matched product."""
    return receipts.where(col(PRODUCT_ID).isNull())


def active_terms(rebate_products: DataFrame) -> DataFrame:
    """Return the catalog IDs of rebate-eligible products, one row per enrolment and active term."""
    terms = rebate_products.select(
        PRODUCT_ID, explode("terms.term_status").alias("term_status")
    )
    return terms.where(col("term_status") == "Active").select(PRODUCT_ID)


def with_eligibility(df: DataFrame, rebate_products: DataFrame) -> DataFrame:
    """Add an `eligible` flag indicating whether the row's product has an active term."""
    eligible_products = (
        active_terms(rebate_products).distinct().withColumn("eligible", lit(True))
    )
    return lookup_join(df, eligible_products, PRODUCT_ID).fillna({"eligible": False})
