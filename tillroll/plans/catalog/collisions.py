"""Detect identifiers that collide with the catalog, either exactly or at an edit distance of 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    exists,
    explode,
    levenshtein,
    sort_array,
    when,
)

from tillroll.functions.text import is_filled, normalize_identifier
from tillroll.operators.joins import anti_join, lookup_join
from tillroll.operators.similarity import one_edit_apart, one_edit_pairs
from tillroll.plans.catalog.identifiers import manufacturer_keys, typed_catalog_keys

_HIT_COLUMNS = ("hits_part_number", "hits_sku", "hits_model")


def catalog_duplicate_identifiers(catalog_df: DataFrame) -> DataFrame:
    """Return the barcodes and manufacturer identifiers shared by two or more catalog products."""
    key_counts_df = (
        typed_catalog_keys(catalog_df)
        .groupBy("kind", "identifier_key")
        .agg(
            count("*").alias("products"),
            F.min("product_uuid").alias("first_product_uuid"),
            F.max("product_uuid").alias("last_product_uuid"),
        )
    )
    return key_counts_df.where(col("products") > 1)


def model_collision_report(scrape_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """For each listing and model key, report the catalog columns and products that already have that key."""
    hit_flags = [
        bool_or(col("keys")[index].eqNullSafe(col("key"))).alias(name)
        for index, name in enumerate(_HIT_COLUMNS)
    ]
    key_stats_df = (
        _explode_manufacturer_keys(catalog_df)
        .groupBy(col("key").alias("model_key"))
        .agg(
            *hit_flags,
            count("*").alias("catalog_products"),
            F.min("product_uuid").alias("first_product_uuid"),
        )
    )
    report_df = lookup_join(
        _scraped_models(scrape_df).distinct(), key_stats_df, "model_key"
    )
    return report_df.fillna(
        {**dict.fromkeys(_HIT_COLUMNS, False), "catalog_products": 0}
    )


def near_model_collisions(scrape_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the scraped model keys that are not in the catalog but are one edit away from a catalog key.

    Products are pre-aggregated by key before the join, so a placeholder shared by much of the catalog
    stays one row. A product with several keys near one model is counted only under the smallest of
    them. Such keys are within two edits of each other, so only those are retained in `twins`.
    """

    def is_smaller_similar_key(other_key: Column) -> Column:
        return (
            is_filled(other_key)
            & (other_key < col("key"))
            & (levenshtein(other_key, "key", 2) >= 0)
        )

    similar_keys = sort_array(array_distinct(F.filter("keys", is_smaller_similar_key)))
    key_counts_df = (
        _explode_manufacturer_keys(catalog_df)
        .withColumn("twins", similar_keys)
        .groupBy("key", "twins")
        .count()
    )
    models_df = _scraped_models(scrape_df).select("model_key").distinct()
    unmatched_df = anti_join(
        models_df, key_counts_df.withColumnRenamed("key", "model_key"), "model_key"
    )
    is_already_counted = exists(
        "twins", lambda similar_key: one_edit_apart(similar_key, "model_key")
    )
    return (
        one_edit_pairs(unmatched_df, key_counts_df, "model_key", "key")
        .join(key_counts_df, "key")
        .groupBy("model_key")
        .agg(
            count_distinct("key").alias("near_keys"),
            F.min("key").alias("first_near_key"),
            F.sum(when(~is_already_counted, col("count"))).alias("near_products"),
        )
    )


def _scraped_models(scrape_df: DataFrame) -> DataFrame:
    return scrape_df.select(
        "product_id", normalize_identifier("model").alias("model_key")
    ).where(is_filled("model_key"))


def _explode_manufacturer_keys(catalog_df: DataFrame) -> DataFrame:
    """Return one row per product and distinct manufacturer `key`, retaining the product's full `keys` array."""
    products_df = catalog_df.select(
        "product_uuid", array(*manufacturer_keys()).alias("keys")
    )
    return products_df.withColumn("key", explode(array_distinct("keys"))).where(
        is_filled("key")
    )
