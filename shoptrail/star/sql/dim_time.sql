SELECT hour, printf('%02d:00', hour) AS hour_label,
    hour BETWEEN 6 AND 11 AS is_morning,
    hour BETWEEN 12 AND 17 AS is_afternoon,
    hour BETWEEN 18 AND 21 AS is_evening,
    hour NOT BETWEEN 6 AND 21 AS is_night,
    CASE WHEN is_morning THEN 'Morning' WHEN is_afternoon THEN 'Afternoon'
        WHEN is_evening THEN 'Evening' ELSE 'Night' END AS hour_group
FROM (SELECT DISTINCT hour(event_time)::INT AS hour FROM cleaned_events)
