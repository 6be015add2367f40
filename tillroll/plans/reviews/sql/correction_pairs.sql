SELECT original_reviewer_id, correcting_reviewer_id, count(*) AS items,
    median(delay) AS median_delay_seconds, max(delay) AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(corrected_at) - epoch_us(original_reviewed_at)) / 1e6 AS delay FROM {{first_corrections}}
)
GROUP BY ALL
