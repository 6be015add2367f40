WITH titles AS (
    SELECT line_item_title, list_distinct(regexp_extract_all(lower(line_item_title), '[a-z0-9]+')) AS words
    FROM (SELECT DISTINCT line_item_title FROM receipt_lines WHERE global_product_catalog_id IS NULL)
), products AS (
    SELECT product_uuid, list_distinct(regexp_extract_all(lower(manufacturer_product_name), '[a-z0-9]+')) AS words
    FROM product_catalog
)
SELECT line_item_title, product_uuid, count(*) / (title_size + name_size - count(*)) AS similarity
FROM (SELECT line_item_title, len(words) AS title_size, unnest(words) AS word FROM titles)
JOIN (SELECT product_uuid, len(words) AS name_size, unnest(words) AS word FROM products) USING (word)
GROUP BY line_item_title, product_uuid, title_size, name_size
HAVING similarity >= 0.7
