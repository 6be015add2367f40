SELECT rebate_id, rebate.supplier_id, rebate_status, supplier_line_item_id, line_key, CASE
    WHEN count(line_item_guid) = 0 THEN 'no_receipt'
    WHEN count(receipt.global_product_catalog_id) = 0 THEN 'unmatched'
    WHEN count(term.global_product_catalog_id) = 0 THEN 'not_eligible'
    WHEN count(term.global_product_catalog_id) FILTER (NOT has_gap) = 0 THEN 'ocr_gap'
END AS reason
FROM {{current_rebates}} rebate
JOIN {{claims}} USING (rebate_id)
LEFT JOIN {{read_receipts}} receipt USING (line_key)
LEFT JOIN {{active_terms}} term ON term.global_product_catalog_id = receipt.global_product_catalog_id
WHERE coalesce(status_enum, 0) NOT IN (3, 5)
GROUP BY 1, 2, 3, 4, 5
HAVING reason IS NOT NULL
