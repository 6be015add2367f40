WITH placed AS (
    SELECT *, row_number() OVER (
        ORDER BY quality_score DESC, length(coalesce(description, '')) DESC, vendor_product_id,
            external_product_id NULLS FIRST, brand_name NULLS FIRST, title NULLS FIRST, store_sku NULLS FIRST,
            upc NULLS FIRST, description NULLS FIRST, product_url NULLS FIRST, image_urls NULLS FIRST
    ) AS place
    FROM (SELECT DISTINCT * FROM {{keyed_vendor_feed}})
)
SELECT vendor_product_id, brand_key, upc, store_sku, title, quality_score
FROM placed
QUALIFY (upc_key = '' OR place = min(place) OVER (PARTITION BY brand_key, upc_key))
    AND (coalesce(sku_key, '') = '' OR place = min(place) OVER (PARTITION BY brand_key, sku_key))
