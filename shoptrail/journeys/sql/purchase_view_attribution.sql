WITH purchases AS (
    SELECT row_number() OVER () AS purchase, user_id, product_id, event_time AS purchased_at, price
    FROM cleaned_events
    WHERE event_type = 'purchase'
)
SELECT purchases.user_id, purchases.product_id, purchased_at, purchases.price,
    count(event_time) AS views, min(event_time) AS first_view_at, max(event_time) AS last_view_at,
    first(user_session ORDER BY event_time, user_session) AS first_view_session
FROM purchases
LEFT JOIN (SELECT * FROM cleaned_events WHERE event_type = 'view') AS seen
    ON seen.user_id = purchases.user_id AND seen.product_id = purchases.product_id
    AND event_time BETWEEN purchased_at - INTERVAL 168 HOURS AND purchased_at
GROUP BY purchase, 1, 2, 3, 4
