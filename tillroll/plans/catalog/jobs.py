"""Catalog job entry points that read from a directory of tables or from named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from tillroll.plans.catalog import (
    candidates,
    clusters,
    collisions,
    feeds,
    linkage,
    resolution,
    upload,
)
from tillroll.settings import EXAMPLE, Settings
from tillroll.sources.quarantine import store_with_quarantine
from tillroll.sources.scratch import materialize, output_folder
from tillroll.sources.tables import Inputs, read_table, read_tables

_FEED_TABLES = ("scraped_products", "scrape_status", "vendor_products")


def build_catalog(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Write one brand's deduplicated upload file and return its rows."""
    rows = materialize(_build_upload_rows(spark, inputs, settings.brand), "upload")
    upload.write_upload(
        rows, output_folder(spark, settings.output_dir, "build_catalog")
    )
    return rows.orderBy(*upload.UPLOAD_ORDER)


def export_catalog(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Write the upload files of all brands in one pass and return their rows."""
    path = output_folder(spark, settings.output_dir, "export_catalog")
    upload.write_upload(_build_upload_rows(spark, inputs, None), path)
    return upload.read_upload(spark, path).select(
        lower("brand").alias("brand_key"), "*"
    )


def merge_catalog_upload(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Merge one brand's upload file into the stored catalog without inserting duplicates."""
    path = output_folder(spark, settings.output_dir, "merged_upload")
    upload.write_upload(
        _build_upload_rows(spark, inputs, settings.brand), path, split_large_brands=True
    )
    catalog = read_table(spark, inputs, "product_catalog")
    table = upload.open_catalog_copy(
        catalog, output_folder(spark, settings.output_dir, "product_catalog")
    )
    upload.merge_upload(table, upload.read_upload(spark, path))
    return table.read()


def catalog_candidate_outcomes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Explain why each candidate of each brand is uploaded, flagged or dropped."""
    return candidates.catalog_candidate_outcomes(
        *read_tables(spark, inputs, *_FEED_TABLES, "product_catalog")
    )


def dedupe_with_promotion(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate candidates, dropping a row only if it duplicates a retained row."""
    return candidates.dedupe_with_promotion(*read_tables(spark, inputs, *_FEED_TABLES))


def validate_scraped_products(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Store valid scraped pages with their keys, and quarantine invalid pages with the rejection reason."""
    pages = feeds.validate_scraped_products(
        *read_tables(spark, inputs, "scraped_products", "scrape_status")
    )
    path = output_folder(spark, settings.output_dir, "scraped_products")
    stored = store_with_quarantine(pages, col("verdict") == "ok", path)
    return stored.select(
        "product_id", "product_url", "verdict", "model_key", "sku_key", "gtin_key"
    )


def dedupe_vendor_feed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Keep each brand's most complete vendor row per UPC and store SKU."""
    return feeds.dedupe_vendor_feed(read_table(spark, inputs, "vendor_products"))


def new_vendor_products(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the vendor rows whose barcode is not in the catalog."""
    new_products = feeds.new_vendor_products(
        *read_tables(spark, inputs, "vendor_products", "product_catalog")
    )
    return new_products.select(
        "vendor_product_id", "brand_name", "title", "upc", "upc_key"
    )


def brand_feed_quality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each brand's vendor feed for completeness and catalog coverage."""
    return feeds.brand_feed_quality(
        *read_tables(spark, inputs, "vendor_products", "product_catalog")
    )


def scrape_vendor_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find listings that are missing from one feed or whose brand differs between feeds."""
    return feeds.scrape_vendor_reconciliation(
        *read_tables(spark, inputs, "scraped_products", "vendor_products")
    )


def catalog_duplicate_identifiers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find barcodes and manufacturer identifiers shared by multiple catalog products."""
    return collisions.catalog_duplicate_identifiers(
        read_table(spark, inputs, "product_catalog")
    )


def model_collision_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report which catalog identifiers match each scraped model."""
    return collisions.model_collision_report(
        *read_tables(spark, inputs, "scraped_products", "product_catalog")
    )


def near_model_collisions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find scraped models that differ from a catalog identifier by one typo."""
    return collisions.near_model_collisions(
        *read_tables(spark, inputs, "scraped_products", "product_catalog")
    )


def product_identity_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster each brand's listings into products by transitively matching shared identifiers."""
    return clusters.product_identity_clusters(
        *read_tables(spark, inputs, "scraped_products", "vendor_products")
    )


def consolidate_catalog(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Map each duplicate catalog product to its surviving record and count the receipt lines to remap."""
    return clusters.consolidate_catalog(
        *read_tables(spark, inputs, "product_catalog", "receipt_lines")
    )


def resolve_products_fuzzy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve scrape, vendor and catalog records into products despite missing or mistyped identifiers."""
    sources = read_tables(
        spark, inputs, "scraped_products", "vendor_products", "product_catalog"
    )
    return resolution.resolve_products(*sources)


def learned_feed_linkage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict each vendor product's listing from its content, to recover missing or malformed ids."""
    return linkage.learned_feed_linkage(
        *read_tables(spark, inputs, "scraped_products", "vendor_products")
    )


def _build_upload_rows(
    spark: SparkSession, inputs: Inputs, brand: str | None
) -> DataFrame:
    return candidates.build_catalog(
        *read_tables(spark, inputs, *_FEED_TABLES, "product_catalog"),
        brand=brand,
        sort=False,
    )
