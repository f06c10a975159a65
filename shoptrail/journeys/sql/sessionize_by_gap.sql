WITH gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_order AS pause
    FROM cleaned_events
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000000)
        OVER (PARTITION BY user_id ORDER BY event_time) AS visit_number
    FROM gaps
)
SELECT user_id, visit_number, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS events, count(DISTINCT user_session) AS logged_sessions,
    if(visit_number > 1, max(pause) // 1000000, NULL) AS idle_seconds
FROM numbered
GROUP BY user_id, visit_number
