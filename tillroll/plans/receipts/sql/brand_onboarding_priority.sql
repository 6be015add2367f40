SELECT brand_key, count(DISTINCT line_item_guid) AS unmatched_lines, count(DISTINCT customer_id) AS customers,
    count(DISTINCT sku_key) AS sku_keys, rank() OVER (ORDER BY unmatched_lines DESC) AS priority
FROM {{keyed_vendor_feed}} JOIN {{read_receipts}} USING (sku_key)
WHERE brand_key IS NOT NULL AND global_product_catalog_id IS NULL
    AND upc_key <> '' AND upc_key NOT IN (SELECT key FROM {{catalog_identifiers}} WHERE kind = 'upc')
GROUP BY brand_key
