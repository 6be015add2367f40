-- October 2025 has 23 business days.
WITH finished AS (
    SELECT reviewer_id FROM {{all_attempts}}
    GROUP BY reviewer_id, line_item_id
    HAVING max(matched_at)::DATE BETWEEN '2025-10-01' AND '2025-10-23'
)
SELECT analyst, count(reviewer_id) AS mtd_total, 772::BIGINT * 23 AS monthly_goal,
    (20000 * mtd_total + monthly_goal) // (2 * monthly_goal) / 100 AS percent_to_goal
FROM {{example_team}} LEFT JOIN finished ON reviewer_id = user_id
GROUP BY user_id, analyst
