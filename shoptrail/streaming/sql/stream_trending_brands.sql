WITH windows AS (
    SELECT brand, to_timestamp((floor(epoch(event_time) / 21600) - unnest([0, 1, 2, 3])) * 21600)
        AS window_start
    FROM cleaned_events
    WHERE event_type = 'view'
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, brand)::INT AS position,
    brand, count(*) AS views
FROM windows
GROUP BY window_start, brand
QUALIFY position <= 5
