SELECT supplier_id, supplier_name, rebate_status, count(*) AS open_rebates,
    count(*) FILTER (days <= 30) AS up_to_30_days, count(*) FILTER (days BETWEEN 31 AND 60) AS from_31_to_60_days,
    count(*) FILTER (days BETWEEN 61 AND 90) AS from_61_to_90_days, count(*) FILTER (days > 90) AS over_90_days,
    max(days)::INTEGER AS oldest_days
FROM (SELECT *, DATE '2025-10-23' - submission_date AS days FROM {{current_rebates}})
LEFT JOIN rebate_suppliers USING (supplier_id)
WHERE days >= 0 AND coalesce(status_enum, 0) NOT IN (3, 5, 10)
GROUP BY 1, 2, 3
