"""Find candidate products for unmatched receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lower, posexplode, when

from tillroll.functions.text import (
    as_text,
    fold_or_null,
    is_filled,
    normalize_digits,
    normalize_identifier,
    words,
)
from tillroll.operators.counting import count_linked_members
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import rank_by_count
from tillroll.operators.similarity import similar_sets
from tillroll.plans.catalog.feeds import new_vendor_products
from tillroll.plans.catalog.identifiers import catalog_keys, manufacturer_keys
from tillroll.plans.receipts.lines import filter_unmatched
from tillroll.sources.scratch import materialize


def unmatched_line_recovery(receipts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return unmatched lines whose SKU matches a catalog identifier, with the product if the match is unique."""
    candidates = (
        catalog_keys(
            catalog, [*manufacturer_keys(), normalize_digits("upc")], "sku_key"
        )
        .groupBy("sku_key")
        .agg(
            count("*").alias("candidates"),
            when(count("*") == 1, F.min("product_uuid")).alias("product_uuid"),
        )
    )
    lines = filter_unmatched(receipts).select(
        "line_item_guid", normalize_identifier("sku").alias("sku_key")
    )
    return lookup_join(
        lines.where(is_filled("sku_key")), candidates, "sku_key", "inner"
    ).distinct()


def brand_onboarding_priority(
    receipts: DataFrame, vendor: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Rank brands by the number of unmatched lines with the store SKU of one of their uncatalogued products."""
    new_products = new_vendor_products(
        vendor.where(col("brand_name").isNotNull()), catalog
    ).where(is_filled("upc_key"))
    skus = new_products.select(
        lower("brand_name").alias("brand_key"),
        normalize_identifier("store_sku").alias("sku_key"),
    )
    brand_skus = materialize(skus.where(is_filled("sku_key")).distinct(), "new-skus")

    metrics = {
        "unmatched_lines": "line_item_guid",
        "customers": "customer_id",
        "sku_keys": "sku_key",
    }
    lines = filter_unmatched(receipts).withColumn(
        "sku_key", normalize_identifier("sku")
    )
    members = lines.select(
        "sku_key",
        posexplode(array(*map(as_text, metrics.values()))).alias("kind", "member"),
    )
    counts = count_linked_members(brand_skus, members.dropna(), "brand_key", "sku_key")
    brands = counts.groupBy("brand_key").agg(
        *(
            F.sum(when(col("kind") == index, col("count"))).alias(name)
            for index, name in enumerate(metrics)
        )
    )
    return rank_by_count(brands.fillna(0), "unmatched_lines", "priority")


def frequent_unmatched_titles(
    receipts: DataFrame, *, min_share: float = 0.005
) -> DataFrame:
    """Return titles that account for at least `min_share` of the unmatched rows with a title.

    Map-side aggregation combines frequent titles, so exact counts cost only one shuffle.
    """
    titles = (
        filter_unmatched(receipts)
        .select(fold_or_null("line_item_title").alias("title_key"))
        .dropna()
    )
    counts = titles.groupBy("title_key").agg(count("*").alias("approx_rows"))
    with_total = counts.withColumn(
        "unmatched_rows", counts.agg(F.sum("approx_rows")).scalar()
    )
    return with_total.where(col("approx_rows") / col("unmatched_rows") >= min_share)


def title_matches(
    receipts: DataFrame, catalog: DataFrame, *, threshold: float = 0.7
) -> DataFrame:
    """Fuzzy-match unmatched titles to product names, keeping all pairs whose token set similarity meets `threshold`."""
    titles = (
        filter_unmatched(receipts)
        .select("line_item_title")
        .distinct()
        .withColumn("title", words("line_item_title"))
    )
    products = catalog.select(
        "product_uuid", words("manufacturer_product_name").alias("name")
    )
    matches = similar_sets(titles, products, "title", "name", threshold)
    return (
        matches.join(titles, "title")
        .join(products, "name")
        .select("line_item_title", "product_uuid", "similarity")
    )
