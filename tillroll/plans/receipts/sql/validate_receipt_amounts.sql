SELECT line_item_guid, quantity_value, unit_cost_value, CASE
    WHEN 0 IN (quantity_value, unit_cost_value) THEN 'zero'
    WHEN quantity_value IS NULL AND trim(quantity, ' ') <> '' THEN 'unreadable'
    WHEN unit_cost_value IS NULL AND trim(unit_cost, ' ') <> '' THEN 'unreadable'
    WHEN quantity_value IS NULL OR unit_cost_value IS NULL THEN 'missing'
    ELSE 'ok'
END AS verdict
FROM {{read_receipts}}
