WITH viewing AS (
    SELECT *, min(event_time) FILTER (event_type = 'view')
        OVER (PARTITION BY user_session, product_id) AS viewed_at
    FROM cleaned_events
), carting AS (
    SELECT *, min(event_time) FILTER (event_type = 'cart' AND event_time >= viewed_at)
        OVER (PARTITION BY user_session, product_id) AS carted_at
    FROM viewing
), buying AS (
    SELECT user_session, product_id, viewed_at, carted_at,
        min(event_time) FILTER (event_type = 'purchase' AND event_time >= carted_at) AS bought_at
    FROM carting
    GROUP BY ALL
)
SELECT product_id, count(*) AS viewed, count(carted_at) AS carted, count(bought_at) AS purchased,
    avg(epoch_us(bought_at) - epoch_us(viewed_at)) / 1000000 AS mean_seconds_to_purchase
FROM buying
WHERE viewed_at IS NOT NULL
GROUP BY product_id
