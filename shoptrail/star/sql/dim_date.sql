SELECT date_id, month(date_id)::INT AS month, day(date_id)::INT AS day,
    quarter(date_id)::INT AS quarter, dayofweek(date_id)::INT + 1 AS day_of_week,
    dayname(date_id) AS day_name
FROM (SELECT DISTINCT event_time::DATE AS date_id FROM cleaned_events)
