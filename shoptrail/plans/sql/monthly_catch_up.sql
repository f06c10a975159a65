WITH kept AS (
    SELECT DISTINCT * FROM raw_events
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
        AND category_code IS NOT NULL AND brand IS NOT NULL AND NOT isnan(price)
        AND user_id IS NOT NULL AND user_session IS NOT NULL
        AND month(event_time) = file_month AND file_year = 2020 AND year(event_time) = 2020
)
SELECT 2020 AS year, month, count(event_time) AS stored_rows,
    count(DISTINCT product_id) AS products,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue,
    if(month = 3, stored_rows, 0) AS warehouse_rows
FROM (VALUES (1), (2), (3)) AS months (month)
LEFT JOIN kept ON file_month = month
GROUP BY month
