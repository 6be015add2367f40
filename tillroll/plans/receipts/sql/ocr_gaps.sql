SELECT line_item_guid, 'https://internal-tools/line-item/' || line_item_guid AS line_item_url, line_item_title,
    uploaded_at, purchased_at, customer_id, manufacturer_part_number, manufacturer_product_name, upc
FROM {{latest_match_per_document}} document
JOIN {{active_terms}} USING (global_product_catalog_id)
JOIN {{read_receipts}} ON line_item_guid = origin_entity_id AND has_gap
LEFT JOIN product_catalog ON product_uuid = document.global_product_catalog_id
WHERE match_type = 'Automatic' AND top_confidence_score = 100
