SELECT *, false AS is_new, false AS needs_review FROM product_catalog
UNION ALL
SELECT uuid, manufacturer_part_number, manufacturer_sku, manufacturer_model_number, manufacturer_product_name, upc,
    true, model_matches_identifier_in_catalog
FROM {{build_catalog}}
