WITH touches AS (
    SELECT DISTINCT reviewer_id, line_item_id, date_trunc('month', matched_at)::DATE AS month,
        date_trunc('month', max(matched_at) OVER (PARTITION BY reviewer_id, line_item_id))::DATE AS last_month
    FROM {{all_attempts}} WHERE reviewer_id IS NOT NULL AND matched_at IS NOT NULL
), months AS (
    SELECT reviewer_id, month, count(*) AS items_at_close, count(*) FILTER (month = last_month) AS items_restated
    FROM touches GROUP BY reviewer_id, month
)
SELECT *, (20000 * items_at_close + monthly_goal) // (2 * monthly_goal) / 100 AS percent_to_goal
FROM (
    SELECT *, 772 * len([d FOR d IN generate_series(month, last_day(month), INTERVAL 1 DAY) IF isodow(d) < 6])
        AS monthly_goal
    FROM months
)
