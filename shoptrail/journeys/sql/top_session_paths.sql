WITH stops AS (
    SELECT user_session, event_time, category_level_1 AS step_1,
        bool_or(event_type = 'purchase') OVER (PARTITION BY user_session) AS buys
    FROM cleaned_events
    QUALIFY step_1 IS DISTINCT FROM
        lag(step_1) OVER (PARTITION BY user_session ORDER BY event_time, step_1)
), routes AS (
    SELECT *, lead(step_1) OVER in_order AS step_2, lead(step_1, 2) OVER in_order AS step_3
    FROM stops
    WINDOW in_order AS (PARTITION BY user_session ORDER BY event_time, step_1)
)
SELECT step_1, step_2, step_3, count(*) AS occurrences, count(DISTINCT user_session) AS sessions,
    count(DISTINCT user_session) FILTER (buys) AS buying_sessions
FROM routes
WHERE step_3 IS NOT NULL
GROUP BY ALL
ORDER BY sessions DESC, step_1, step_2, step_3
LIMIT 100
