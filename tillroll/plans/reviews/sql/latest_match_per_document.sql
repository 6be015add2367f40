SELECT DISTINCT ON (document_id) document_id, attempt.matched_at, attempt.match_type, attempt.top_confidence_score,
    parsed_document.origin_entity_id, parsed_document.global_product_catalog_id
FROM (SELECT *, unnest(if(len(match_attempts) > 0, match_attempts, [NULL])) AS attempt FROM review_events)
ORDER BY 2 DESC NULLS LAST, 3 DESC NULLS LAST, 4 DESC NULLS LAST, 5 DESC NULLS LAST, 6 DESC NULLS LAST
