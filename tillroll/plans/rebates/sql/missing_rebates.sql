SELECT line_key, global_product_catalog_id, min(uploaded_at) AS uploaded_at, bool_or(has_gap) AS has_ocr_gap
FROM {{read_receipts}}
SEMI JOIN {{active_terms}} USING (global_product_catalog_id)
ANTI JOIN {{claims}} USING (line_key)
WHERE line_key IS NOT NULL
GROUP BY ALL
