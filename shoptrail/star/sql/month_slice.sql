SELECT *
FROM cleaned_events
WHERE year = 2019 AND month = 12
