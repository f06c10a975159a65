WITH bought AS (
    SELECT DISTINCT user_session, product_id FROM cleaned_events WHERE event_type = 'purchase'
), items AS (
    SELECT *, (SELECT count(DISTINCT user_session) FROM bought) AS total,
        count(*) OVER (PARTITION BY product_id) AS own
    FROM bought
), found AS (
    SELECT a.product_id AS product_1, b.product_id AS product_2, NULL::VARCHAR AS product_3,
        a.total, (a.own / a.total) * (b.own / a.total) AS by_chance
    FROM items AS a
    JOIN items AS b ON a.user_session = b.user_session AND a.product_id < b.product_id
    UNION ALL
    SELECT a.product_id, b.product_id, c.product_id,
        a.total, (a.own / a.total) * (b.own / a.total) * (c.own / a.total)
    FROM items AS a
    JOIN items AS b ON a.user_session = b.user_session AND a.product_id < b.product_id
    JOIN items AS c ON b.user_session = c.user_session AND b.product_id < c.product_id
)
SELECT product_1, product_2, product_3, count(*) AS baskets,
    baskets / max(total) AS support, support / max(by_chance) AS lift
FROM found
GROUP BY 1, 2, 3
HAVING count(*) >= 2
