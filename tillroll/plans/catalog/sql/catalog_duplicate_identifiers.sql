SELECT kind, key AS identifier_key, count(DISTINCT product_uuid) AS products,
    min(product_uuid) AS first_product_uuid, max(product_uuid) AS last_product_uuid
FROM {{catalog_identifiers}}
GROUP BY kind, key
HAVING products > 1
