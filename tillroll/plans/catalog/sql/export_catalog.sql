WITH uploaded AS (
    SELECT *, sha1(array_to_string([coalesce(length(x) || ':' || x, '-') FOR x IN [
        offer.vendor_product_id::VARCHAR, page.product_id::VARCHAR, page.brand, page.model, page.product_name,
        page.product_url, page.description, page.store_sku, page.gtin, offer.brand_name, offer.title,
        offer.store_sku, offer.upc, offer.description, offer.product_url, offer.image_urls
    ]], '')) AS digest
    FROM {{ranked_candidates}} WHERE outcome IN ('new', 'flagged')
)
SELECT page.brand_key,
    format('{}-{}-5{}-a{}-{}', digest[1:8], digest[9:12], digest[14:16], digest[18:20], digest[21:32]) AS uuid,
    'GenericProduct' AS family, page.model AS manufacturer_part_number, page.model AS manufacturer_sku,
    page.model AS manufacturer_model_number, offer.upc, NULL::VARCHAR AS ean,
    page.product_name AS manufacturer_product_name, page.product_url, page.description AS manufacturer_description,
    page.brand, page.brand AS brand_name, 'disabled' AS publish_status,
    outcome = 'flagged' AS model_matches_identifier_in_catalog, false AS duplicate_upc_in_catalog,
    page.product_id::VARCHAR AS scraped_product_id, offer.external_product_id AS vendor_external_id,
    offer.store_sku AS vendor_store_sku, offer.image_urls
FROM uploaded
