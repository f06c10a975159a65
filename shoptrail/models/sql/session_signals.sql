WITH marked AS (
    SELECT *,
        min(event_time) FILTER (event_type = 'purchase') OVER (PARTITION BY user_session)
            AS bought_at,
        bought_at IS NULL OR event_time < bought_at AS counts
    FROM cleaned_events
)
SELECT user_session, min(event_time)::DATE AS started_on,
    count(*) FILTER (counts AND event_type = 'view') AS views,
    count(*) FILTER (counts AND event_type = 'cart') AS carts,
    count(*) FILTER (counts AND event_type = 'remove_from_cart') AS removals,
    count(bought_at) > 0 AS purchased
FROM marked
GROUP BY user_session
