SELECT original_reviewer_id AS reviewer_id, count(DISTINCT line_item_id) AS missed_items,
    count(DISTINCT line_item_id) FILTER (rebate_id IS NOT NULL) AS claimed_items,
    count(DISTINCT rebate_id) AS rebate_count
FROM {{first_corrections}} LEFT JOIN {{claims}} USING (line_item_id)
GROUP BY 1
