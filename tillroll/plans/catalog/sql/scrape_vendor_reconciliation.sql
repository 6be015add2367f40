WITH pages AS (
    SELECT product_id::VARCHAR AS listing_id, count(*) AS n, list(lower(brand)) AS brands,
        list(trim(lower(brand), ' ')) AS trimmed
    FROM (SELECT DISTINCT * FROM scraped_products) WHERE product_id IS NOT NULL GROUP BY 1
), offers AS (
    SELECT external_product_id AS listing_id, count(*) AS n, list(lower(brand_name)) AS brands,
        list(trim(lower(brand_name), ' ')) AS trimmed
    FROM (SELECT DISTINCT * FROM vendor_products) WHERE external_product_id IS NOT NULL GROUP BY 1
)
SELECT listing_id, coalesce(pages.n, 0) AS scrape_rows, coalesce(offers.n, 0) AS vendor_rows, CASE
    WHEN offers.n IS NULL THEN 'scrape_only'
    WHEN pages.n IS NULL THEN 'vendor_only'
    WHEN list_has_any(pages.brands, offers.brands) THEN 'agreed'
    WHEN list_has_any(pages.trimmed, offers.trimmed) THEN 'brand_spacing'
    ELSE 'brand_conflict'
END AS verdict
FROM pages FULL JOIN offers USING (listing_id)
