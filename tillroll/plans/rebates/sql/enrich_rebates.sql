SELECT rebate.* EXCLUDE (status_label, rebate_status), external_line_item_guid, external_line_item_id,
    'https://internal-tools/line-item/' || external_line_item_guid AS line_item_url,
    'https://internal-portal/rebates/' || rebate_id AS rebate_url,
    status_label AS rebate_status_label, supplier_name, rebate.tenant_id AS rebate_tenant_id,
    rebate.synced_at AS rebate_synced_at, line.synced_at AS line_item_synced_at, global_product_catalog_id,
    source_system AS receipt_source, customer_id, line_item_title, product_match_confidence_score, sku,
    ocr_vendor_name, (submission_date - created_on)::INTEGER AS days_between_created_and_submitted
FROM {{labelled_rebates}} rebate
LEFT JOIN rebate_suppliers USING (supplier_id)
LEFT JOIN rebate_line_links USING (rebate_id)
LEFT JOIN {{current_lines}} line USING (supplier_line_item_id)
LEFT JOIN receipt_lines ON lower(trim(line_item_guid, ' ')) = lower(trim(external_line_item_guid, ' '))
