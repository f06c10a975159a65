SELECT event_time::DATE AS date_id, count(*) AS events
FROM cleaned_events
GROUP BY ALL
