WITH statuses AS (
    SELECT DISTINCT ON (rebate_id) * FROM rebates ORDER BY synced_at DESC NULLS LAST, status_enum DESC NULLS LAST
), lines AS (
    SELECT date_trunc('week', min(uploaded_at))::DATE AS upload_week,
        count(global_product_catalog_id) > 0 AS is_matched,
        bool_or(global_product_catalog_id IN {{active_terms}}) AS is_eligible,
        line_key IN (SELECT line_key FROM {{claims}}) AS is_claimed,
        line_key IN (
            SELECT line_key FROM {{claims}} JOIN statuses USING (rebate_id) WHERE status_enum = 10
        ) AS is_paid
    FROM {{read_receipts}} WHERE line_key IS NOT NULL GROUP BY line_key
)
SELECT upload_week, count(*) AS uploaded, count(*) FILTER (is_matched) AS matched,
    count(*) FILTER (is_eligible) AS eligible, count(*) FILTER (is_eligible AND is_claimed) AS claimed,
    count(*) FILTER (is_eligible AND is_paid) AS paid
FROM lines GROUP BY upload_week
