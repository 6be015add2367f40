WITH known AS (SELECT DISTINCT product_uuid, key FROM {{catalog_identifiers}} WHERE kind = 'model')
SELECT model_key, count(DISTINCT key) AS near_keys, min(key) AS first_near_key,
    count(DISTINCT product_uuid) AS near_products
FROM (SELECT model_key FROM {{keyed_scrape}} WHERE model_key <> '' EXCEPT SELECT key FROM known)
JOIN known ON levenshtein(model_key, key) = 1
GROUP BY model_key
