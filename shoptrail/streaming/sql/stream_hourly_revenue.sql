SELECT date_trunc('hour', event_time) AS window_start, category_level_1,
    count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM cleaned_events
GROUP BY ALL
