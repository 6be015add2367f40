WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date,
        min(day) AS first_day, max(day) AS last_day
    FROM {{review_work}}
), series AS (
    SELECT date, count(day) AS n FROM days LEFT JOIN {{review_work}} ON day = date GROUP BY date
), trials AS (
    SELECT date AS origin, unnest(range(30))::INTEGER AS lead_days
    FROM days WHERE date - 21 >= first_day AND date + 29 <= last_day
), errors AS (
    SELECT lead_days, actual.n, round(avg(past.n)) - actual.n AS error
    FROM trials
    JOIN series actual ON actual.date = origin + lead_days
    JOIN series past ON isodow(past.date) = isodow(actual.date) AND past.date BETWEEN origin - 21 AND origin - 1
    GROUP BY origin, lead_days, actual.n
)
SELECT lead_days, count(*) AS origins, avg(error) AS bias, avg(abs(error)) AS mae,
    sum(abs(error)) / nullif(sum(n), 0) AS wape
FROM errors GROUP BY ALL
