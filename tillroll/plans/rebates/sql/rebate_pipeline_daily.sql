WITH evenings AS (
    SELECT DISTINCT ON (date, rebate_id) date::DATE AS date, rebate_id, supplier_id, rebate_status
    FROM generate_series(DATE '2025-06-30', DATE '2025-10-31', INTERVAL 1 DAY) days(date)
    JOIN {{labelled_history}} ON changed_at::DATE <= date AND rebate_id IS NOT NULL
    ORDER BY changed_at DESC, change_id DESC
), sightings AS (
    SELECT date, supplier_id, rebate_status, bool_or(today) AS has, bool_or(NOT today) AS had
    FROM (SELECT *, true AS today FROM evenings UNION ALL SELECT * REPLACE (date + 1 AS date), false FROM evenings)
    GROUP BY date, supplier_id, rebate_status, rebate_id
)
SELECT date, supplier_id, rebate_status, count(*) FILTER (has) AS rebate_count,
    count(*) FILTER (NOT had) AS moved_in, count(*) FILTER (NOT has) AS moved_out
FROM sightings WHERE date BETWEEN '2025-07-01' AND '2025-10-31'
GROUP BY 1, 2, 3
