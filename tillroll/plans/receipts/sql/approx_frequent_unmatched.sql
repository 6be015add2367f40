SELECT lower(trim(line_item_title, ' ')) AS title_key, count(*) AS approx_rows,
    (sum(count(*)) OVER ())::BIGINT AS unmatched_rows
FROM receipt_lines
WHERE global_product_catalog_id IS NULL AND title_key <> ''
GROUP BY title_key
QUALIFY approx_rows * 200 >= unmatched_rows
