-- The day on which each item entered the review queue and the day on which it left.
SELECT *, (
    SELECT min(matched_at::DATE) FROM {{ranked_reviews}} review
    WHERE review.line_item_id = item.line_item_id AND matched_at::DATE >= opened_on
) AS closed_on
FROM (SELECT line_item_id, min(day) AS opened_on FROM {{review_work}} WHERE line_item_id IS NOT NULL GROUP BY ALL) item
