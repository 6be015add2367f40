"""Validation, deduplication and reconciliation of the scraped and vendor feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    trim,
    when,
)

from tillroll.functions.hashing import fingerprint
from tillroll.functions.text import (
    as_text,
    completeness_score,
    is_blank,
    is_filled,
    normalize_digits,
    normalize_identifier,
)
from tillroll.operators.dedupe import dedupe_multi_key
from tillroll.operators.joins import (
    drop_existing,
    flag_collisions,
    semi_join,
    lookup_join,
)
from tillroll.operators.ordering import ORDINAL, distinct_with_ordinal
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.scratch import materialize

FETCH_SUCCESS = "Success"
_VENDOR_IDS = ("vendor_product_id", "external_product_id")


def validate_scraped_products(scrape: DataFrame, status: DataFrame) -> DataFrame:
    """Add identifier keys and a `verdict` to each scraped row: 'ok', or the reason it failed validation."""
    fetches = status.groupBy("product_url").agg(
        bool_or(col("status").eqNullSafe(FETCH_SUCCESS)).alias("fetched")
    )
    verdict = (
        when(col("fetched").isNull(), "no_status")
        .when(~col("fetched"), "not_successful")
        .when(is_blank("model"), "no_model")
        .otherwise("ok")
    )
    return lookup_join(scrape, fetches, "product_url").select(
        *scrape.columns, verdict.alias("verdict"), *_page_keys()
    )


def usable_pages(scrape: DataFrame, status: DataFrame) -> DataFrame:
    """Return the rows that `validate_scraped_products` marks 'ok', reading only successful fetches."""
    fetched = status.where(col("status") == FETCH_SUCCESS)
    return semi_join(scrape.where(~is_blank("model")), fetched, "product_url").select(
        "*", *_page_keys()
    )


def validate_vendor_products(vendor: DataFrame) -> DataFrame:
    """Add identifier keys to each vendor row, and a `reject_reason` if its UPC or store SKU is missing."""
    return vendor.withColumns(
        {
            "upc_key": normalize_digits("upc"),
            "sku_key": normalize_identifier("store_sku"),
            "reject_reason": when(is_blank("upc"), "no_upc").when(
                is_blank("store_sku"), "no_sku"
            ),
        }
    )


def dedupe_vendor_feed(vendor: DataFrame) -> DataFrame:
    """Deduplicate each brand's vendor rows, keeping those that are the most complete for both UPC and store SKU."""
    ranking = {
        "gaps": -_vendor_score(),
        "brevity": -coalesce(length("description"), lit(0)),
    }
    ranked = distinct_with_ordinal(
        vendor.withColumns(ranking),
        [*ranking, *_VENDOR_IDS],
        list(SCHEMAS["vendor_products"]),
    )
    rows = validate_vendor_products(ranked).withColumns(
        {"brand_key": lower("brand_name"), "quality_score": _vendor_score()}
    )
    output_cols = [
        "vendor_product_id",
        "brand_key",
        "upc",
        "store_sku",
        "title",
        "quality_score",
    ]
    dedupe_keys = ["upc_key", "sku_key"]
    projected = materialize(
        rows.select(ORDINAL, *output_cols, *dedupe_keys), "vendor-rows"
    )
    return dedupe_multi_key(projected, dedupe_keys, ["brand_key"]).select(*output_cols)


def new_vendor_products(vendor: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return vendor rows whose barcode is empty or not yet in the catalog, with `upc_key` added."""
    barcode = normalize_digits("upc")
    return drop_existing(
        vendor.withColumn("upc_key", barcode), catalog, "upc_key", barcode
    )


def brand_feed_quality(vendor: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute completeness and catalog barcode coverage for each brand's distinct vendor rows."""
    rows = validate_vendor_products(vendor).select(
        fingerprint(*vendor.columns).alias("row"),
        lower("brand_name").alias("brand_key"),
        "upc_key",
        col("reject_reason").isNull().alias("usable"),
        _vendor_score().alias("score"),
    )
    barcode_stats = (
        rows.distinct()
        .groupBy("brand_key", "upc_key")
        .agg(
            count("*").alias("feed_rows"),
            count_if("usable").alias("usable_rows"),
            count_if(col("score") == 4).alias("complete_rows"),
            F.sum("score").alias("score"),
        )
    )
    return (
        flag_collisions(
            barcode_stats, catalog, "upc_key", [normalize_digits("upc")], "catalogued"
        )
        .groupBy("brand_key")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("feed_rows", "usable_rows", "complete_rows")
            ),
            (F.sum("score") / F.sum("feed_rows")).alias("mean_score"),
            count_if(is_filled("upc_key")).alias("upc_keys"),
            count_if("catalogued").alias("catalogued_upc_keys"),
        )
    )


def scrape_vendor_reconciliation(scrape: DataFrame, vendor: DataFrame) -> DataFrame:
    """Count each feed's distinct rows per listing id and check whether the feeds agree on the brand.

    The feeds are unioned and aggregated by brand, then trimmed brand, then listing. They agree at a level
    when a group has rows from both feeds, which avoids joining scraped rows to vendor rows.
    """

    def prepare_feed(
        feed: DataFrame, id_col: str, brand_col: str, is_scrape: bool
    ) -> DataFrame:
        return feed.where(col(id_col).isNotNull()).select(
            fingerprint(*feed.columns).alias("row"),
            as_text(id_col).alias("listing_id"),
            lower(brand_col).alias("brand"),
            lit(int(is_scrape)).alias("scrape_rows"),
            lit(int(not is_scrape)).alias("vendor_rows"),
        )

    rows = prepare_feed(scrape, "product_id", "brand", True).union(
        prepare_feed(vendor, "external_product_id", "brand_name", False)
    )
    counts = [F.sum(name).alias(name) for name in ("scrape_rows", "vendor_rows")]
    in_both = (
        col("brand").isNotNull() & (col("scrape_rows") > 0) & (col("vendor_rows") > 0)
    )
    by_brand = (
        rows.distinct()
        .groupBy("listing_id", "brand")
        .agg(*counts)
        .withColumn("agreed", in_both)
    )
    agreed = bool_or("agreed").alias("agreed")
    by_trimmed_brand = by_brand.groupBy("listing_id", trim("brand").alias("brand")).agg(
        *counts, agreed
    )
    listings = by_trimmed_brand.groupBy("listing_id").agg(
        *counts, agreed, bool_or(in_both).alias("nearly_agreed")
    )
    verdict = (
        when(col("vendor_rows") == 0, "scrape_only")
        .when(col("scrape_rows") == 0, "vendor_only")
        .when(col("agreed"), "agreed")
        .when(col("nearly_agreed"), "brand_spacing")
        .otherwise("brand_conflict")
    )
    return listings.select(
        "listing_id", "scrape_rows", "vendor_rows", verdict.alias("verdict")
    )


def _page_keys() -> list[Column]:
    return [
        normalize_identifier("model").alias("model_key"),
        normalize_identifier("store_sku").alias("sku_key"),
        normalize_digits("gtin").alias("gtin_key"),
    ]


def _vendor_score() -> Column:
    return completeness_score("description", "image_urls", "product_url", "title")
