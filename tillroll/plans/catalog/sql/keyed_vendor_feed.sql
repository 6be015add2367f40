-- The vendor rows with their keys, the reason to reject them, and their completeness.
SELECT *, lower(brand_name) AS brand_key,
    regexp_replace(coalesce(upc, ''), '[^0-9]', '', 'g') AS upc_key,
    regexp_replace(lower(store_sku), '[^a-z0-9]', '', 'g') AS sku_key,
    CASE WHEN trim(coalesce(upc, ''), ' ') = '' THEN 'no_upc' WHEN trim(coalesce(store_sku, ''), ' ') = '' THEN 'no_sku'
        END AS reject_reason,
    len([x FOR x IN [description, image_urls, product_url, title] IF x <> ''])::INTEGER AS quality_score
FROM vendor_products
