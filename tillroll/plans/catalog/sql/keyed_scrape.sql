-- The scraped rows with their keys.
SELECT *, lower(brand) AS brand_key,
    regexp_replace(lower(model), '[^a-z0-9]', '', 'g') AS model_key,
    regexp_replace(lower(store_sku), '[^a-z0-9]', '', 'g') AS sku_key,
    regexp_replace(coalesce(gtin, ''), '[^0-9]', '', 'g') AS gtin_key
FROM scraped_products
