"""Format, write and read catalog uploads, and merge them into the stored catalog."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    lit,
    lower,
    md5,
    regexp_replace,
    uuid,
)

from tillroll.functions.hashing import as_uuid, fingerprint
from tillroll.functions.text import normalize_digits
from tillroll.operators.joins import drop_existing
from tillroll.plans.catalog.identifiers import MANUFACTURER_IDENTIFIERS
from tillroll.sources.csv_files import read_csv, write_csv, write_sorted_csv_files
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.versions import VersionedFolder

IdMode = Literal["stable", "random"]

# Schema of an upload file.
UPLOAD_COLUMNS = {
    "uuid": "string",
    "family": "string",
    "manufacturer_part_number": "string",
    "manufacturer_sku": "string",
    "manufacturer_model_number": "string",
    "upc": "string",
    "ean": "string",
    "manufacturer_product_name": "string",
    "product_url": "string",
    "manufacturer_description": "string",
    "brand": "string",
    "brand_name": "string",
    "publish_status": "string",
    "model_matches_identifier_in_catalog": "boolean",
    "duplicate_upc_in_catalog": "boolean",
    "scraped_product_id": "string",
    "vendor_external_id": "string",
    "vendor_store_sku": "string",
    "image_urls": "string",
}
UPLOAD_ORDER = ("brand", "manufacturer_model_number")

# Default values for new products.
_DEFAULTS = {
    "family": "GenericProduct",
    "ean": None,
    "publish_status": "disabled",
    "duplicate_upc_in_catalog": False,
}

# Maps upload columns to candidate columns where the names differ.
_SOURCE_COLUMNS = {
    **dict.fromkeys(MANUFACTURER_IDENTIFIERS, "model"),
    "manufacturer_product_name": "product_name",
    "manufacturer_description": "description",
    "brand_name": "brand",
    "model_matches_identifier_in_catalog": "model_in_catalog",
    "scraped_product_id": "listing_id",
    "vendor_external_id": "listing_id",
}


def to_upload_format(
    candidates: DataFrame, key_cols: Sequence[str], id_mode: IdMode = "stable"
) -> DataFrame:
    """Convert screened candidates to the upload schema, adding ids, defaults, flags and lineage.

    A 'stable' id is a hash of `key_cols`, so it is deterministic across reruns and task retries.
    A 'random' id is regenerated on every run.
    """
    if id_mode not in ("stable", "random"):
        raise ValueError(f"id_mode must be 'stable' or 'random', not {id_mode!r}")
    columns = {name: col(_SOURCE_COLUMNS.get(name, name)) for name in UPLOAD_COLUMNS}
    columns |= {
        name: lit(value).cast(UPLOAD_COLUMNS[name]) for name, value in _DEFAULTS.items()
    }
    columns["uuid"] = as_uuid(fingerprint(*key_cols)) if id_mode == "stable" else uuid()
    return candidates.select(*(column.alias(name) for name, column in columns.items()))


def write_upload(df: DataFrame, path: str, *, split_large_brands: bool = False) -> None:
    """Publish a new version of the upload, with one folder and one sorted CSV file per brand.

    If the consumer accepts multiple files per brand, `split_large_brands` range-partitions each brand by model,
    which also allows the files to be read back in parallel.
    """
    output_df = df.withColumn("brand_folder", _brand_folder())
    sort_cols = ["brand_folder", *UPLOAD_ORDER]

    def write(folder: str) -> None:
        if split_large_brands:
            write_csv(
                output_df.repartitionByRange(*sort_cols).sortWithinPartitions(
                    *sort_cols
                ),
                folder,
                ["brand_folder"],
            )
        else:
            write_sorted_csv_files(output_df, folder, "brand_folder", UPLOAD_ORDER)

    VersionedFolder(df.sparkSession, path).commit(write)


def upload_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest upload version."""
    versions = VersionedFolder(spark, path)
    return versions.path_of(versions.newest())


def read_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest upload version."""
    return read_csv(spark, upload_folder(spark, path), UPLOAD_COLUMNS)


def open_catalog_copy(catalog: DataFrame, path: str) -> StoredTable:
    """Open the stored catalog, initializing it from `catalog` if it does not exist."""
    table = StoredTable(catalog.sparkSession, path)
    if not table.exists():
        table.publish(
            catalog.withColumns({"is_new": lit(False), "needs_review": lit(False)})
        )
    return table


def merge_upload(table: StoredTable, upload: DataFrame) -> None:
    """Insert upload rows whose id and barcode are both new to the stored catalog, in a single commit."""
    products = upload.select(
        col("uuid").alias("product_uuid"),
        *MANUFACTURER_IDENTIFIERS,
        "manufacturer_product_name",
        "upc",
        lit(True).alias("is_new"),
        col("model_matches_identifier_in_catalog").alias("needs_review"),
        normalize_digits("upc").alias("upc_key"),
    )
    existing = table.read()
    new_id_rows = products.join(existing, "product_uuid", "left_anti")
    new_products = drop_existing(
        new_id_rows, existing, "upc_key", normalize_digits("upc")
    )
    table.append(
        existing.where(lit(False)).unionByName(
            new_products.drop("upc_key"), allowMissingColumns=True
        )
    )


def _brand_folder() -> Column:
    """Build a filesystem-safe folder name from a readable brand slug and a hash that prevents collisions."""
    brand = lower("brand")
    slug = left(regexp_replace(brand, "[^a-z0-9]+", "_"), lit(40))
    return concat_ws("-", slug, md5(brand))
