SELECT *, count(*) OVER product AS priced_lines, median(unit_cost) OVER product AS median_unit_cost
FROM (
    SELECT DISTINCT line_item_guid, global_product_catalog_id, unit_cost_value AS unit_cost
    FROM {{read_receipts}} WHERE global_product_catalog_id IS NOT NULL AND unit_cost_value > 0
)
WINDOW product AS (PARTITION BY global_product_catalog_id)
QUALIFY priced_lines >= 3 AND unit_cost >= 20 * median_unit_cost
