SELECT user_session,
    first(user_id ORDER BY event_time, product_id, user_id) AS user_id,
    min(event_time) AS started_at,
    (epoch_us(max(event_time)) - epoch_us(started_at)) // 1000000 AS duration_seconds,
    first(product_id ORDER BY event_time, product_id) AS entry_product_id,
    last(product_id ORDER BY event_time, product_id) AS exit_product_id,
    count(*) AS events, count(DISTINCT product_id) AS products,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM cleaned_events
GROUP BY user_session
