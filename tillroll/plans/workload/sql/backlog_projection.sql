WITH RECURSIVE spells AS {{queue_spells}}, flows AS (
    SELECT date, (
        SELECT round(count(*) / 3)::BIGINT FROM spells
        WHERE opened_on BETWEEN '2025-10-02' AND '2025-10-22' AND isodow(opened_on) = isodow(date)
    ) AS expected_opened, (
        SELECT round(count(*) / 3)::BIGINT FROM spells
        WHERE closed_on BETWEEN '2025-10-02' AND '2025-10-22' AND isodow(closed_on) = isodow(date)
    ) AS expected_closed
    FROM {{example_horizon}}
), queue AS (
    SELECT DATE '2025-10-22' AS date, count(*) AS projected_backlog
    FROM spells WHERE opened_on < '2025-10-23' AND (closed_on IS NULL OR closed_on >= '2025-10-23')
    UNION ALL
    SELECT flows.date, greatest(projected_backlog + expected_opened - expected_closed, 0)
    FROM queue JOIN flows ON flows.date = queue.date + 1
)
SELECT * FROM flows JOIN queue USING (date)
