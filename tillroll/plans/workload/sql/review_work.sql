-- The dated event rows that need a review.
SELECT *, created_at::DATE AS day
FROM review_events
WHERE created_at IS NOT NULL AND (bucket_placement_method = 'Manual' OR bucket_name = 'Review')
