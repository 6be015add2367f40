SELECT store, source_system, count(*) AS line_rows, count(*) FILTER (quantity_value = 0) AS zero_quantity,
    count(*) FILTER (unit_cost_value = 0) AS zero_cost,
    count(*) FILTER (0 IN (quantity_value, unit_cost_value)) AS gap_rows,
    count(*) FILTER (0 IN (quantity_value, unit_cost_value) AND product_match_confidence_score = 100)
        AS confident_gap_rows,
    gap_rows / line_rows AS gap_rate
FROM (SELECT DISTINCT * FROM {{read_receipts}})
GROUP BY store, source_system
