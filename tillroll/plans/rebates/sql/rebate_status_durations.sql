WITH beginnings AS (
    SELECT * FROM {{labelled_history}} WHERE rebate_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY rebate_status IS DISTINCT FROM
        lag(rebate_status) OVER (PARTITION BY rebate_id ORDER BY changed_at, change_id)
), stays AS (
    SELECT *, epoch_us(lead(changed_at) OVER (PARTITION BY rebate_id ORDER BY changed_at, change_id) - changed_at)
        / 86400e6 AS days
    FROM beginnings
)
SELECT supplier_id, rebate_status, supplier_name, count(DISTINCT rebate_id) AS rebate_count,
    count(days) AS ended_stays, count(*) - count(days) AS open_stays, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(days) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(days) + 9) // 10] AS p90_days
FROM stays LEFT JOIN rebate_suppliers USING (supplier_id)
GROUP BY 1, 2, 3
