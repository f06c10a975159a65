WITH RECURSIVE marked AS (
    SELECT *, min(event_time) FILTER (event_type = 'purchase') OVER (PARTITION BY user_session)
        AS bought_at
    FROM cleaned_events
), trails AS (
    SELECT DISTINCT user_session, event_time, product_id, bought_at IS NOT NULL AS buys
    FROM marked
    WHERE event_type = 'view' AND (bought_at IS NULL OR event_time < bought_at)
), steps AS MATERIALIZED (
    SELECT product_id, buys,
        lead(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) AS target
    FROM trails
), worths (iteration, product_id, moves, purchase_chance) AS (
    SELECT 0, product_id, count(*), 0::DOUBLE FROM steps GROUP BY product_id
    UNION ALL
    SELECT iteration + 1, steps.product_id, count(*),
        avg(if(target IS NULL, buys::INT, purchase_chance))
    FROM steps
    JOIN worths ON worths.product_id = coalesce(target, steps.product_id)
    WHERE iteration < 10
    GROUP BY iteration, steps.product_id
)
SELECT product_id, moves, purchase_chance FROM worths WHERE iteration = 10
