WITH approvals AS (
    SELECT rebate_id, min(changed_at) AS approved_at FROM rebate_status_history
    WHERE status_enum BETWEEN 6 AND 10 AND changed_at IS NOT NULL GROUP BY 1
), versions AS (
    SELECT *, nullif(lower(trim(external_line_item_guid, ' ')), '') AS line_key,
        row_number() OVER (ORDER BY synced_at, external_line_item_guid NULLS FIRST) AS place
    FROM supplier_line_items WHERE synced_at IS NOT NULL
), claims AS (
    SELECT rebate_id, supplier_line_item_id, approved_at,
        last(line_key ORDER BY place) FILTER (synced_at <= approved_at) AS approved_line_key,
        last(line_key ORDER BY place) AS current_line_key, max(synced_at) AS current_synced_at
    FROM approvals JOIN rebate_line_links USING (rebate_id) JOIN versions USING (supplier_line_item_id)
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN approved_line_key IS NULL THEN 'added' WHEN current_line_key IS NULL THEN 'removed'
    ELSE 'replaced' END AS change
FROM claims WHERE approved_line_key IS DISTINCT FROM current_line_key
