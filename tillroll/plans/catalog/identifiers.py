"""Normalized identifier keys for products in the existing catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, explode, inline, lit, struct

from tillroll.functions.text import is_filled, normalize_digits, normalize_identifier

MANUFACTURER_IDENTIFIERS = (
    "manufacturer_part_number",
    "manufacturer_sku",
    "manufacturer_model_number",
)


def manufacturer_keys() -> list[Column]:
    """Return the normalized part number, SKU and model columns. A scraped model may match any of them."""
    return [normalize_identifier(name) for name in MANUFACTURER_IDENTIFIERS]


def catalog_keys(catalog: DataFrame, keys: list[Column], output_col: str) -> DataFrame:
    """Return one row per `product_uuid` and distinct non-empty key, with the key in `output_col`."""
    exploded = catalog.select(
        "product_uuid", explode(array_distinct(array(*keys))).alias(output_col)
    )
    return exploded.where(is_filled(output_col))


def typed_catalog_keys(catalog: DataFrame) -> DataFrame:
    """Return one row per `product_uuid`, `kind` ('upc' or 'model') and distinct non-empty `identifier_key`."""
    keys = [
        ("upc", normalize_digits("upc")),
        *(("model", key) for key in manufacturer_keys()),
    ]
    entries = [
        struct(lit(kind).alias("kind"), key.alias("identifier_key"))
        for kind, key in keys
    ]
    exploded = catalog.select("product_uuid", inline(array_distinct(array(*entries))))
    return exploded.where(is_filled("identifier_key"))
