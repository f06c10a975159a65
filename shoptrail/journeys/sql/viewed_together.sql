WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM (SELECT DISTINCT user_session, product_id FROM cleaned_events WHERE event_type = 'view')
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_sessions,
        shared_sessions / (max(a.sessions) + max(b.sessions) - shared_sessions) AS similarity
    FROM seen AS a
    JOIN seen AS b ON a.user_session = b.user_session AND a.product_id <> b.product_id
    GROUP BY 1, 2
    HAVING count(*) >= 2
)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id)::INT
        AS position,
    other_product_id, shared_sessions, similarity
FROM pairs
QUALIFY position <= 5
