-- The receipt rows with their keys and their amounts as numbers.
SELECT *, nullif(lower(trim(line_item_guid, ' ')), '') AS line_key,
    nullif(lower(trim(ocr_vendor_name, ' ')), '') AS store,
    nullif(regexp_replace(lower(sku), '[^a-z0-9]', '', 'g'), '') AS sku_key,
    try_cast(regexp_extract(quantity, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) + 0 AS quantity_value,
    try_cast(regexp_extract(unit_cost, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) + 0 AS unit_cost_value,
    coalesce(0 IN (try_cast(quantity AS DOUBLE), try_cast(unit_cost AS DOUBLE)), false) AS has_gap
FROM receipt_lines
