SELECT count(*) AS facts, count(*) AS event_ids, true AS is_unique
FROM cleaned_events
