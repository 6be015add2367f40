WITH RECURSIVE ballots AS (
    SELECT line_item_id, reviewer_id, matched_product_id AS choice
    FROM (
        SELECT DISTINCT ON (line_item_id, reviewer_id) * FROM {{ranked_reviews}}
        WHERE reviewer_id IS NOT NULL ORDER BY place DESC
    )
    QUALIFY count(*) OVER (PARTITION BY line_item_id) > 1
), standings AS (
    SELECT DISTINCT 0 AS iteration, reviewer_id, 0::BIGINT AS votes, 0::BIGINT AS decided, 0::BIGINT AS agreed,
        1000 AS weight
    FROM ballots
    UNION ALL
    SELECT iteration + 1, reviewer_id, count(*), count(*) FILTER (leaders = 1) AS settled,
        count(*) FILTER (leaders = 1 AND leads) AS won, (1000 * (won + 1) // (settled + 2))::INTEGER
    FROM (
        SELECT *, count(DISTINCT [choice]) FILTER (leads) OVER (PARTITION BY line_item_id) AS leaders
        FROM (
            SELECT *, support = max(support) OVER (PARTITION BY line_item_id) AS leads
            FROM (
                SELECT iteration, ballots.*, sum(weight) OVER (PARTITION BY line_item_id, choice) AS support
                FROM ballots JOIN standings USING (reviewer_id)
            )
        )
    )
    GROUP BY iteration, reviewer_id
    HAVING iteration < 5
)
SELECT * EXCLUDE (iteration) FROM standings WHERE iteration = 5
