WITH matched AS (
    SELECT DISTINCT * FROM {{read_receipts}} WHERE global_product_catalog_id IS NOT NULL
), at_store AS (
    SELECT global_product_catalog_id, store, 'store' AS basis, count(*) AS n, median(unit_cost_value) AS cost
    FROM matched WHERE unit_cost_value > 0 GROUP BY ALL
), anywhere AS (
    SELECT global_product_catalog_id, 'product' AS basis, count(*) AS n, median(unit_cost_value) AS cost
    FROM matched WHERE unit_cost_value > 0 GROUP BY ALL
)
SELECT gap.*, coalesce(at_store.basis, anywhere.basis, 'none') AS basis,
    coalesce(at_store.n, anywhere.n, 0) AS evidence_rows, coalesce(at_store.cost, anywhere.cost) AS suggested_unit_cost
FROM (SELECT DISTINCT line_item_guid, global_product_catalog_id, store FROM matched WHERE unit_cost_value = 0) gap
LEFT JOIN at_store USING (global_product_catalog_id, store)
LEFT JOIN anywhere USING (global_product_catalog_id)
