WITH days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM review_events
)
SELECT date, strftime(date, '%a') AS weekday, isodow(date)::INTEGER AS iso_dow, iso_dow < 6 AS is_business_day,
    (SELECT count(*) FROM review_events WHERE created_at::DATE = date) AS event_rows,
    (SELECT count(*) FROM {{review_work}} WHERE day = date) AS review_rows,
    (SELECT count(DISTINCT line_item_id) FROM {{review_work}} WHERE day = date) AS review_items
FROM days
