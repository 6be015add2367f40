SELECT DISTINCT * EXCLUDE (place)
FROM {{second_opinions}}
WHERE original_product_id <> corrected_product_id
