SELECT reviewer_id, count(*) AS first_reviews, count(corrected_product_id) AS missed_items,
    1 - missed_items / first_reviews AS accuracy
FROM {{ranked_reviews}} LEFT JOIN {{first_corrections}} USING (line_item_id)
WHERE place = 1 AND reviewer_id IS NOT NULL
GROUP BY reviewer_id
