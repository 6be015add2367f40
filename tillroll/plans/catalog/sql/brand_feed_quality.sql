SELECT brand_key, count(*) AS feed_rows, count(*) FILTER (reject_reason IS NULL) AS usable_rows,
    count(*) FILTER (quality_score = 4) AS complete_rows, avg(quality_score) AS mean_score,
    count(DISTINCT nullif(upc_key, '')) AS upc_keys, count(DISTINCT key) AS catalogued_upc_keys
FROM (SELECT DISTINCT * FROM {{keyed_vendor_feed}})
LEFT JOIN (SELECT DISTINCT key FROM {{catalog_identifiers}} WHERE kind = 'upc') ON key = upc_key
GROUP BY brand_key
