WITH carts AS (
    SELECT DISTINCT user_session, product_id, event_time AS carted_at
    FROM cleaned_events
    WHERE event_type = 'cart'
)
SELECT *, (
    SELECT min(event_time) FROM cleaned_events AS later
    WHERE event_type = 'purchase'
        AND later.user_session = carts.user_session AND later.product_id = carts.product_id
        AND event_time BETWEEN carted_at AND carted_at + INTERVAL 60 MINUTES
) AS purchased_at
FROM carts
