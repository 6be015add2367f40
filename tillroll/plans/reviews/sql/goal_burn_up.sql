-- October 2025 has 23 business days.
WITH seen AS (
    SELECT reviewer_id, line_item_id, matched_at::DATE AS day, DATE '2025-10-01' + unnest(range(23))::INTEGER AS date
    FROM {{all_attempts}}
    WHERE reviewer_id IS NOT NULL AND matched_at::DATE BETWEEN '2025-10-01' AND '2025-10-23'
), totals AS (
    SELECT reviewer_id, date, count(DISTINCT [line_item_id]) FILTER (day <= date) AS mtd_total
    FROM seen GROUP BY reviewer_id, date
)
SELECT reviewer_id, date, mtd_total - lag(mtd_total, 1, 0) OVER so_far AS new_items, mtd_total,
    772 * count(*) FILTER (isodow(date) < 6) OVER so_far AS goal_to_date,
    (20000 * mtd_total + 772 * 23) // (2 * 772 * 23) / 100 AS percent_to_goal
FROM totals
WINDOW so_far AS (PARTITION BY reviewer_id ORDER BY date)
