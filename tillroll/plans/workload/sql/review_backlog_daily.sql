WITH spells AS {{queue_spells}}, days AS (
    SELECT unnest(generate_series(min(opened_on), max(coalesce(closed_on, opened_on)), INTERVAL 1 DAY))::DATE AS date
    FROM spells
)
SELECT date, count(*) FILTER (opened_on = date) AS opened, count(*) FILTER (closed_on = date) AS closed,
    count(*) FILTER (closed_on IS NULL OR closed_on > date) AS backlog,
    (date - min(opened_on) FILTER (closed_on IS NULL OR closed_on > date))::INTEGER AS oldest_open_days
FROM days JOIN spells ON opened_on <= date
GROUP BY date
