SELECT customer_id, date, count(*) FILTER (isodow(day) = isodow(date)) / 3 AS expected_events,
    round(expected_events)::INTEGER AS forecast_value
FROM (
    SELECT customer_id, day, DATE '2025-10-23' + unnest(range(30))::INTEGER AS date
    FROM {{review_work}} WHERE day BETWEEN '2025-10-02' AND '2025-10-22'
)
GROUP BY customer_id, date
