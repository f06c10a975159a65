SELECT user_id, count(DISTINCT user_session) AS sessions,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM cleaned_events
GROUP BY user_id
