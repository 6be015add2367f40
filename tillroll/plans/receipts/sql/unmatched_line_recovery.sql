SELECT line_item_guid, sku_key, count(DISTINCT holder.product_uuid) AS candidates,
    if(candidates = 1, min(holder.product_uuid), NULL) AS product_uuid
FROM {{read_receipts}} JOIN {{catalog_identifiers}} holder ON key = sku_key
WHERE global_product_catalog_id IS NULL
GROUP BY line_item_guid, sku_key
