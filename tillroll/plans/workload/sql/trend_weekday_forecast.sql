-- Every weekday has the same twelve weeks, so the shared slope is the mean of the weekdays' own slopes.
WITH counts AS (
    SELECT customer_id, day - DATE '2025-07-31' AS t, count(*) AS n
    FROM {{review_work}} WHERE day BETWEEN '2025-07-31' AND '2025-10-22' GROUP BY ALL
), grid AS (
    SELECT customer_id, unnest(range(84 + 30)) AS t FROM (SELECT DISTINCT customer_id FROM counts)
), fits AS (
    SELECT grid.customer_id, grid.t % 7 AS weekday, avg(grid.t) AS middle, avg(coalesce(n, 0)) AS level,
        avg(regr_slope(coalesce(n, 0), grid.t)) OVER (PARTITION BY grid.customer_id) AS slope
    FROM grid LEFT JOIN counts ON counts.customer_id IS NOT DISTINCT FROM grid.customer_id AND counts.t = grid.t
    WHERE grid.t < 84 GROUP BY 1, 2
)
SELECT grid.customer_id, DATE '2025-07-31' + t::INTEGER AS date, slope AS slope_per_day,
    greatest(level + slope * (t - middle), 0) AS forecast
FROM grid JOIN fits ON fits.customer_id IS NOT DISTINCT FROM grid.customer_id AND weekday = t % 7
WHERE t >= 84
