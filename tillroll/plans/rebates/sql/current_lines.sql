-- The newest version of each supplier line.
SELECT DISTINCT ON (supplier_line_item_id) * FROM supplier_line_items
ORDER BY synced_at DESC NULLS LAST, external_line_item_guid DESC NULLS LAST, external_line_item_id DESC NULLS LAST,
    tenant_id DESC NULLS LAST
