WITH kept AS (
    SELECT DISTINCT * FROM raw_events
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
        AND category_code IS NOT NULL AND brand IS NOT NULL AND NOT isnan(price)
        AND user_id IS NOT NULL AND user_session IS NOT NULL
        AND month(event_time) = file_month AND file_year = 2020 AND file_month = 2
)
SELECT event_time::DATE AS date_id, count(*) AS stored_rows, count(*) AS fact_rows,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue,
    2020 AS next_year, 3 AS next_month
FROM kept
WHERE year(event_time) = 2020
GROUP BY date_id
