WITH children AS (
    SELECT 'attempt_reviewer' AS relation, reviewer_id::VARCHAR AS key,
        reviewer_id IN (SELECT user_id FROM user_accounts) AS found
    FROM {{all_attempts}}
    UNION ALL
    SELECT 'event_line', parsed_document.origin_entity_id AS id, id IN (SELECT line_item_guid FROM receipt_lines)
    FROM review_events
    UNION ALL
    SELECT 'line_product', global_product_catalog_id AS id, id IN (SELECT product_uuid FROM product_catalog)
    FROM receipt_lines
    UNION ALL
    SELECT 'rebate_product', global_product_catalog_id AS id, id IN (SELECT product_uuid FROM product_catalog)
    FROM rebate_products
    UNION ALL
    SELECT 'rebate_supplier', supplier_id, supplier_id IN (SELECT supplier_id FROM rebate_suppliers) FROM rebates
    UNION ALL
    SELECT 'link_rebate', rebate_id, rebate_id IN (SELECT rebate_id FROM rebates) FROM rebate_line_links
    UNION ALL
    SELECT 'link_line', supplier_line_item_id AS id, id IN (SELECT supplier_line_item_id FROM supplier_line_items)
    FROM rebate_line_links
)
SELECT relation, count(children.relation) AS child_rows, count(children.relation) - count(key) AS null_keys,
    count(key) FILTER (NOT found) AS orphan_rows, count(DISTINCT key) FILTER (NOT found) AS orphan_keys
FROM unnest([
    'attempt_reviewer', 'event_line', 'line_product', 'rebate_product', 'rebate_supplier', 'link_rebate', 'link_line'
]) relations(relation)
LEFT JOIN children USING (relation)
GROUP BY relation
