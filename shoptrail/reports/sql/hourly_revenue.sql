SELECT hour(event_time)::INT AS hour,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS total_revenue
FROM cleaned_events
GROUP BY ALL
ORDER BY hour
