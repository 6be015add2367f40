-- Every entry of every event's attempt list, repeats included.
SELECT line_item_id, unnest(match_attempts, recursive := true)
FROM review_events
