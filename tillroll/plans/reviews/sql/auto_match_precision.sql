WITH latest AS (
    SELECT DISTINCT ON (line_item_id, match_type = 'Automatic') *
    FROM {{all_attempts}} WHERE line_item_id IS NOT NULL
    ORDER BY matched_at DESC NULLS LAST, top_confidence_score DESC NULLS LAST, matched_product_id DESC NULLS LAST
), scores AS (
    SELECT machine.top_confidence_score, count(*) AS items, count(person.line_item_id) AS reviewed,
        count(*) FILTER (person.matched_product_id = machine.matched_product_id) AS confirmed
    FROM latest machine
    LEFT JOIN latest person ON person.line_item_id = machine.line_item_id AND person.match_type <> 'Automatic'
    WHERE machine.match_type = 'Automatic'
        AND machine.matched_product_id IS NOT NULL AND machine.top_confidence_score IS NOT NULL
    GROUP BY 1
)
SELECT *, confirmed / nullif(reviewed, 0) AS confirmed_share,
    sum(confirmed) OVER upward / nullif(sum(reviewed) OVER upward, 0) AS share_at_or_above
FROM scores
WINDOW upward AS (ORDER BY top_confidence_score DESC)
