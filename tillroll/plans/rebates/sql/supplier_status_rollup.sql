WITH newest AS (
    SELECT *, date_trunc('month', submission_date)::DATE AS month FROM {{current_rebates}}
), levels AS (
    SELECT 'status' AS level, month, supplier_id, rebate_status, count(*) AS n,
        n / sum(n) OVER (PARTITION BY month, supplier_id) AS share
    FROM newest GROUP BY month, supplier_id, rebate_status
    UNION ALL
    SELECT 'supplier', month, supplier_id, NULL, count(*) AS n, n / sum(n) OVER (PARTITION BY month)
    FROM newest GROUP BY month, supplier_id
    UNION ALL
    SELECT 'month', month, NULL, NULL, count(*) AS n, n / sum(n) OVER () FROM newest GROUP BY month
    UNION ALL
    SELECT 'all', NULL, NULL, NULL, count(*), 1 FROM newest HAVING count(*) > 0
)
SELECT level, month, supplier_id, rebate_status, supplier_name, n AS rebate_count, share
FROM levels LEFT JOIN rebate_suppliers USING (supplier_id)
