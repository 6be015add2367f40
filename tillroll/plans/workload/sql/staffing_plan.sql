SELECT date_trunc('week', date)::DATE AS week_start, sum(forecast_value)::BIGINT AS forecast_items,
    (count(*) FILTER (iso_dow < 6))::INTEGER AS business_days,
    forecast_items / (772 * business_days) AS analyst_load, ceil(analyst_load)::BIGINT AS analysts_needed
FROM {{weekday_forecast}}
GROUP BY 1
