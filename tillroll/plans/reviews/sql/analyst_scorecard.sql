WITH reviewed AS (
    SELECT reviewer_id, count(DISTINCT line_item_id) AS items_reviewed
    FROM {{ranked_reviews}} WHERE reviewer_id IS NOT NULL GROUP BY ALL
), corrected AS (
    SELECT correcting_reviewer_id AS reviewer_id, count(DISTINCT line_item_id) AS items
    FROM {{second_opinions}} WHERE original_product_id IS NULL GROUP BY ALL
)
SELECT reviewer_id, first_name || ' ' || last_name AS analyst, items_reviewed,
    coalesce(first_reviews, 0) AS first_reviews, coalesce(missed_items, 0) AS missed_items,
    coalesce(items, 0) AS items_corrected, accuracy, rank() OVER (ORDER BY items_reviewed DESC) AS output_rank
FROM reviewed
LEFT JOIN {{reviewer_accuracy}} USING (reviewer_id)
LEFT JOIN corrected USING (reviewer_id)
LEFT JOIN user_accounts ON user_id = reviewer_id
