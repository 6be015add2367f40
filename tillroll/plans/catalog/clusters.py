"""Entity resolution: cluster records into products using connected components over shared identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    struct,
    when,
)

from tillroll.functions.text import (
    as_text,
    completeness_score,
    is_filled,
    normalize_digits,
    normalize_identifier,
)
from tillroll.operators.components import cluster_by_shared_keys
from tillroll.operators.joins import lookup_join
from tillroll.plans.catalog.identifiers import typed_catalog_keys


def product_identity_clusters(scrape_df: DataFrame, vendor_df: DataFrame) -> DataFrame:
    """Assign each listing to a cluster of same-brand listings linked by model, store SKU, GTIN or UPC."""
    pages_df = scrape_df.dropna(subset=["product_id", "brand"]).withColumns(
        {"brand_key": lower("brand"), "listing_id": as_text("product_id")}
    )
    pages_df = pages_df.withColumn("listing", concat_ws(":", "listing_id", "brand_key"))
    listings_df = pages_df.select(
        "listing", "listing_id", "brand_key", "product_id"
    ).distinct()
    offers_df = vendor_df.select(
        lower("brand_name").alias("brand_key"),
        as_text("external_product_id").alias("listing_id"),
        "upc",
    )

    def unpivot_keys(df: DataFrame, **keys: Column) -> DataFrame:
        entries = [
            struct(lit(kind).alias("kind"), key.alias("key"))
            for kind, key in keys.items()
        ]
        return df.select("listing", "brand_key", inline(array(*entries))).where(
            is_filled("key")
        )

    page_keys_df = unpivot_keys(
        pages_df,
        model=normalize_identifier("model"),
        sku=normalize_identifier("store_sku"),
        gtin=normalize_digits("gtin"),
    )
    vendor_keys_df = unpivot_keys(
        lookup_join(offers_df, listings_df, ["brand_key", "listing_id"], "inner"),
        upc=normalize_digits("upc"),
    )
    members_df = cluster_by_shared_keys(
        listings_df, page_keys_df.unionByName(vendor_keys_df), "listing"
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("product_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    labelled_df = lookup_join(members_df, clusters_df, "component", "inner")
    return labelled_df.select("brand_key", "product_id", "cluster_id", "cluster_size")


def consolidate_catalog(catalog_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Map each catalog product to the most complete record in its cluster and count the receipt lines to repoint."""
    products_df = catalog_df.select(
        "product_uuid", completeness_score(*catalog_df.columns).alias("completeness")
    )
    members_df = cluster_by_shared_keys(
        products_df, typed_catalog_keys(catalog_df), "product_uuid"
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min(struct(-col("completeness"), "product_uuid"))["product_uuid"].alias(
            "survivor_uuid"
        ),
        count("*").alias("group_size"),
    )
    line_counts_df = receipts_df.groupBy(
        col("global_product_catalog_id").alias("product_uuid")
    ).agg(count_distinct("line_item_guid").alias("lines"))
    is_duplicate = col("product_uuid") != col("survivor_uuid")
    return lookup_join(
        lookup_join(members_df, clusters_df, "component", "inner"),
        line_counts_df,
        "product_uuid",
    ).select(
        "product_uuid",
        "survivor_uuid",
        "group_size",
        coalesce(when(is_duplicate, col("lines")), lit(0)).alias("lines_to_repoint"),
    )
