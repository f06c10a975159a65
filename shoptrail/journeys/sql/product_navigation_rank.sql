WITH RECURSIVE moves AS MATERIALIZED (
    SELECT product_id,
        lead(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) AS target
    FROM (
        SELECT DISTINCT user_session, event_time, product_id FROM cleaned_events
        WHERE event_type = 'view'
    )
), links AS MATERIALIZED (
    SELECT product_id, target, count(*) AS weight,
        weight / sum(count(*)) OVER (PARTITION BY product_id) AS share
    FROM moves
    WHERE product_id <> target
    GROUP BY product_id, target
), scores (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / count(*) OVER () FROM (SELECT DISTINCT product_id FROM moves)
    UNION ALL
    SELECT iteration + 1, product_id,
        0.15 / count(*) OVER () + 0.85 * (
            coalesce(received, 0)
            + avg(if(product_id IN (SELECT product_id FROM links), 0, score)) OVER ()
        )
    FROM scores
    LEFT JOIN (
        SELECT target AS product_id, sum(score * share) AS received
        FROM scores JOIN links USING (product_id)
        GROUP BY target
    ) USING (product_id)
    WHERE iteration < 10
)
SELECT product_id, score,
    (SELECT coalesce(sum(weight), 0) FROM links WHERE target = scores.product_id)::BIGINT
        AS inbound_moves
FROM scores
WHERE iteration = 10
