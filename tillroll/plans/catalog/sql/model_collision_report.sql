SELECT product_id, model_key,
    count(*) FILTER (field = 'manufacturer_part_number') > 0 AS hits_part_number,
    count(*) FILTER (field = 'manufacturer_sku') > 0 AS hits_sku,
    count(*) FILTER (field = 'manufacturer_model_number') > 0 AS hits_model,
    count(DISTINCT product_uuid) AS catalog_products, min(product_uuid) AS first_product_uuid
FROM {{keyed_scrape}} LEFT JOIN {{catalog_identifiers}} ON kind = 'model' AND key = model_key
WHERE model_key <> ''
GROUP BY product_id, model_key
