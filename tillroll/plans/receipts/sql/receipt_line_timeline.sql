WITH entries(guid, number, happened_at, ref_id, detail, matched_product_id) AS (
    SELECT line_item_guid, 1, uploaded_at, customer_id, source_system, NULL FROM receipt_lines
    UNION ALL SELECT parsed_document.origin_entity_id, 2, created_at, event_id, bucket_name, NULL FROM review_events
    UNION ALL SELECT guid, 3, entry.matched_at, entry.reviewer_id, entry.match_type, entry.matched_product_id
        FROM (SELECT parsed_document.origin_entity_id AS guid, unnest(match_attempts) AS entry FROM review_events)
        WHERE entry IS NOT NULL
    UNION ALL SELECT external_line_item_guid, 4, synced_at, supplier_line_item_id, NULL, NULL FROM {{current_lines}}
    UNION ALL SELECT external_line_item_guid, 5, changed_at, rebate_id, rebate_status, NULL FROM {{current_lines}}
        JOIN rebate_line_links USING (supplier_line_item_id) JOIN {{labelled_history}} USING (rebate_id)
)
SELECT line_key,
    (row_number() OVER (PARTITION BY line_key ORDER BY happened_at, number, ref_id, detail, matched_product_id))::INT
        AS step,
    ['uploaded', 'queued', 'attempt', 'claimed', 'status'][number] AS stage,
    happened_at, ref_id, detail, matched_product_id
FROM (SELECT DISTINCT lower(trim(guid, ' ')) AS line_key, * EXCLUDE (guid) FROM entries)
WHERE line_key <> '' AND line_key IN (SELECT lower(trim(line_item_guid, ' ')) FROM receipt_lines)
