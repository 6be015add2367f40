-- Each item's first review beside every later review in which someone else chose a product.
SELECT line_item_id, later.place,
    earliest.reviewer_id AS original_reviewer_id,
    earliest.matched_at AS original_reviewed_at,
    earliest.matched_product_id AS original_product_id,
    later.reviewer_id AS correcting_reviewer_id,
    later.matched_at AS corrected_at,
    later.matched_product_id AS corrected_product_id
FROM {{ranked_reviews}} earliest JOIN {{ranked_reviews}} later USING (line_item_id)
WHERE earliest.place = 1 AND later.reviewer_id <> earliest.reviewer_id AND later.matched_product_id IS NOT NULL
