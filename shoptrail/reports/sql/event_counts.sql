SELECT product_id, event_type, count(*) AS events
FROM cleaned_events
GROUP BY ALL
