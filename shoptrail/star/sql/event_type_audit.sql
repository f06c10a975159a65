SELECT event_type, event_type_id, count(event_time) AS events, count(DISTINCT user_id) AS users,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM cleaned_events
FULL JOIN (VALUES ('view', 1), ('cart', 2), ('purchase', 3)) AS types (event_type, event_type_id)
    USING (event_type)
GROUP BY ALL
