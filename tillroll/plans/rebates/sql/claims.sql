-- Every rebate row with each line that it claims.
SELECT rebate_id, supplier_id, supplier_line_item_id, external_line_item_id AS line_item_id,
    nullif(lower(trim(external_line_item_guid, ' ')), '') AS line_key
FROM rebates JOIN rebate_line_links USING (rebate_id) JOIN {{current_lines}} USING (supplier_line_item_id)
