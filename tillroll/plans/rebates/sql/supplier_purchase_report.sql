SELECT supplier_id, global_product_catalog_id, manufacturer_product_name, count(*) AS line_rows,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (quantity_value > 0 AND unit_cost_value > 0) AS priced_rows,
    coalesce(sum(quantity_value * unit_cost_value) FILTER (quantity_value > 0 AND unit_cost_value > 0), 0) AS spend
FROM (SELECT DISTINCT supplier_id, receipt.* FROM {{claims}} JOIN {{read_receipts}} receipt USING (line_key))
LEFT JOIN product_catalog ON product_uuid = global_product_catalog_id
GROUP BY 1, 2, 3
