SELECT line_item_id, original_reviewer_id, correcting_reviewer_id, original_reviewed_at, corrected_at,
    corrected_product_id
FROM {{second_opinions}}
WHERE original_product_id IS NULL AND original_reviewer_id = 5000000001
