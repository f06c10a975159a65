SELECT event_time::DATE AS date_id,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS total_revenue,
    day(date_id)::INT AS day_index, dayofweek(date_id)::INT + 1 AS day_of_week,
    (dayofweek(date_id) IN (0, 6))::INT AS is_weekend
FROM cleaned_events
GROUP BY date_id
