"""Input table schemas."""

from __future__ import annotations

from collections.abc import Mapping

SCHEMAS = {
    "review_events": {
        "event_id": "bigint",
        "line_item_id": "bigint",
        "document_id": "bigint",
        "customer_id": "bigint",
        "created_at": "timestamp_ntz",
        "bucket_placement_method": "string",
        "bucket_name": "string",
        "parsed_document": "struct<origin_entity_id: string, global_product_catalog_id: string>",
        "match_attempts": (
            "array<struct<matched_at: timestamp_ntz, reviewer_id: bigint, matched_product_id: bigint,"
            " match_type: string, top_confidence_score: int>>"
        ),
        "synced_at": "timestamp_ntz",
    },
    "receipt_lines": {
        "line_item_guid": "string",
        "line_item_title": "string",
        "uploaded_at": "timestamp_ntz",
        "purchased_at": "timestamp_ntz",
        "customer_id": "bigint",
        "quantity": "string",
        "unit_cost": "string",
        "global_product_catalog_id": "string",
        "source_system": "string",
        "product_match_confidence_score": "int",
        "sku": "string",
        "ocr_vendor_name": "string",
    },
    "user_accounts": {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
    },
    "product_catalog": {
        "product_uuid": "string",
        "manufacturer_part_number": "string",
        "manufacturer_sku": "string",
        "manufacturer_model_number": "string",
        "manufacturer_product_name": "string",
        "upc": "string",
    },
    "scraped_products": {
        "product_id": "bigint",
        "brand": "string",
        "model": "string",
        "product_name": "string",
        "product_url": "string",
        "description": "string",
        "store_sku": "string",
        "gtin": "string",
    },
    "scrape_status": {"product_url": "string", "status": "string"},
    "vendor_products": {
        "vendor_product_id": "bigint",
        "external_product_id": "string",
        "brand_name": "string",
        "title": "string",
        "store_sku": "string",
        "upc": "string",
        "description": "string",
        "product_url": "string",
        "image_urls": "string",
    },
    "rebate_products": {
        "product_id": "bigint",
        "global_product_catalog_id": "string",
        "terms": "array<struct<term_id: bigint, term_status: string>>",
    },
    "rebate_suppliers": {"supplier_id": "bigint", "supplier_name": "string"},
    "rebates": {
        "rebate_id": "bigint",
        "supplier_id": "bigint",
        "status_enum": "int",
        "tenant_id": "bigint",
        "created_on": "date",
        "submission_date": "date",
        "synced_at": "timestamp_ntz",
    },
    "rebate_line_links": {"rebate_id": "bigint", "supplier_line_item_id": "bigint"},
    "supplier_line_items": {
        "supplier_line_item_id": "bigint",
        "external_line_item_guid": "string",
        "external_line_item_id": "bigint",
        "tenant_id": "bigint",
        "synced_at": "timestamp_ntz",
    },
    "rebate_status_history": {
        "change_id": "bigint",
        "rebate_id": "bigint",
        "status_enum": "int",
        "changed_at": "timestamp_ntz",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
