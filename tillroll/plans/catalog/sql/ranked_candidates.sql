-- Every candidate of every brand with its overall place, its rank under each key and its outcome.
WITH pairs AS (
    SELECT DISTINCT page, offer,
        len([x FOR x IN [page.description, offer.image_urls, offer.product_url, offer.title] IF x <> ''])::INTEGER
            AS score
    FROM {{keyed_scrape}} page
    JOIN {{keyed_vendor_feed}} offer
        ON offer.brand_key = page.brand_key AND offer.external_product_id = page.product_id::VARCHAR
    WHERE offer.reject_reason IS NULL AND trim(page.model, ' ') <> ''
        AND page.product_url IN (SELECT product_url FROM scrape_status WHERE status = 'Success')
), placed AS (
    SELECT *, row_number() OVER (
        ORDER BY score DESC, length(coalesce(page.description, '')) DESC, offer.vendor_product_id, page.product_id,
            page.brand, page.model, page.product_name NULLS FIRST, page.product_url, page.description NULLS FIRST,
            page.store_sku NULLS FIRST, page.gtin NULLS FIRST, offer.brand_name, offer.title NULLS FIRST,
            offer.store_sku, offer.upc, offer.description NULLS FIRST, offer.product_url NULLS FIRST,
            offer.image_urls NULLS FIRST
    ) AS place
    FROM pairs
), ranked AS (
    SELECT *,
        if(offer.upc_key <> '', rank() OVER (PARTITION BY page.brand_key, offer.upc_key ORDER BY place), 1) AS upc_rank,
        if(page.model_key <> '', rank() OVER (PARTITION BY page.brand_key, page.model_key ORDER BY place), 1)
            AS model_rank,
        if(page.sku_key <> '', rank() OVER (PARTITION BY page.brand_key, page.sku_key ORDER BY place), 1) AS sku_rank,
        if(page.gtin_key <> '', rank() OVER (PARTITION BY page.brand_key, page.gtin_key ORDER BY place), 1) AS gtin_rank
    FROM placed
)
SELECT *, CASE
    WHEN greatest(upc_rank, model_rank, sku_rank, gtin_rank) > 1 THEN 'duplicate'
    WHEN offer.upc_key IN (SELECT key FROM {{catalog_identifiers}} WHERE kind = 'upc') THEN 'upc_in_catalog'
    WHEN page.model_key IN (SELECT key FROM {{catalog_identifiers}} WHERE kind = 'model') THEN 'flagged'
    ELSE 'new'
END AS outcome
FROM ranked
