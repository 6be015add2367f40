-- The manual attempts on known items, numbered per item.
SELECT *, row_number() OVER (
    PARTITION BY line_item_id
    ORDER BY matched_at NULLS FIRST, reviewer_id NULLS FIRST, matched_product_id NULLS FIRST
) AS place
FROM {{all_attempts}}
WHERE line_item_id IS NOT NULL AND match_type <> 'Automatic'
