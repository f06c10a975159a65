SELECT DISTINCT file_year, file_month, * EXCLUDE (file_year, file_month)
FROM raw_events
