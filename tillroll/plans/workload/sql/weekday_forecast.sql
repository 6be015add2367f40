SELECT date, round(count(day) / 3)::INTEGER AS forecast_value, strftime(date, '%a') AS weekday,
    isodow(date)::INTEGER AS iso_dow
FROM {{example_horizon}}
LEFT JOIN {{review_work}} ON isodow(day) = isodow(date) AND day BETWEEN '2025-10-02' AND '2025-10-22'
GROUP BY date
