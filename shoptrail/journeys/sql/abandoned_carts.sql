WITH carts AS (
    SELECT user_session, user_id, product_id, event_time AS carted_at, price
    FROM cleaned_events
    WHERE event_type = 'cart'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_session, user_id, product_id ORDER BY event_time DESC, price DESC
    )
)
SELECT *, (
    SELECT min(event_time) FROM cleaned_events AS later
    WHERE event_type = 'purchase'
        AND later.user_id = carts.user_id AND later.product_id = carts.product_id
        AND event_time BETWEEN carted_at AND carted_at + INTERVAL 168 HOURS
) AS recovered_at
FROM carts
WHERE NOT EXISTS (
    SELECT 1 FROM cleaned_events AS later
    WHERE event_type IN ('purchase', 'remove_from_cart') AND event_time >= carted_at
        AND later.user_session = carts.user_session
        AND later.user_id = carts.user_id AND later.product_id = carts.product_id
)
