SELECT event_id, position::INTEGER AS position, line_item_id, document_id, unnest(match_attempts[position + 1])
FROM (
    SELECT *, unnest(CASE WHEN len(match_attempts) > 0 THEN range(len(match_attempts)) ELSE [NULL] END) AS position
    FROM (SELECT DISTINCT ON (event_id) * FROM review_events)
)
