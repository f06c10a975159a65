SELECT *
FROM raw_events
WHERE month(event_time) = file_month
