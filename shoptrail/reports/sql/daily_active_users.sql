WITH active AS (
    SELECT DISTINCT user_id, event_time::DATE AS active_on,
        min(event_time::DATE) OVER (PARTITION BY user_id) AS first_on
    FROM cleaned_events
)
SELECT date_id,
    count(DISTINCT user_id) FILTER (active_on = date_id) AS active_users,
    count(DISTINCT user_id) FILTER (first_on = date_id) AS new_users,
    count(DISTINCT user_id) FILTER (active_on > date_id - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT active_on AS date_id FROM active)
JOIN active ON active_on BETWEEN date_id - 29 AND date_id
GROUP BY date_id
