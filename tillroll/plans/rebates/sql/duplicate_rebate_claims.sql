SELECT line_key, count(DISTINCT rebate_id) AS rebate_count, count(DISTINCT supplier_line_item_id) AS supplier_lines,
    min(rebate_id) AS first_rebate_id, max(rebate_id) AS last_rebate_id
FROM {{claims}}
WHERE line_key IS NOT NULL
GROUP BY line_key
HAVING rebate_count > 1
