SELECT line_item_id, reviewer_id, matched_at, matched_product_id, queued_at,
    (epoch_us(matched_at) - epoch_us(queued_at)) / 1e6 AS wait_seconds
FROM {{ranked_reviews}}
JOIN (SELECT line_item_id, min(created_at) AS queued_at FROM review_events GROUP BY ALL) USING (line_item_id)
WHERE place = 1
