-- Each missed item with its first correction.
SELECT * EXCLUDE (place, original_product_id)
FROM {{second_opinions}}
WHERE original_product_id IS NULL
QUALIFY place = min(place) OVER (PARTITION BY line_item_id)
