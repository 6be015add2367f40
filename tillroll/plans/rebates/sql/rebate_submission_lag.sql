SELECT supplier_id, date_trunc('month', created_on)::DATE AS month, supplier_name, count(*) AS rebate_count,
    count(days) AS with_lag, count(*) FILTER (days < 0) AS negative_lag, avg(days) AS mean_days,
    quantile_disc(days, 0.5) AS median_days, quantile_disc(days, 0.9) AS p90_days
FROM (SELECT *, (submission_date - created_on)::INTEGER AS days FROM {{current_rebates}})
LEFT JOIN rebate_suppliers USING (supplier_id)
GROUP BY 1, 2, 3
