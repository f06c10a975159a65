WITH lacking AS (
    SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session,
        string_split(category_code, '.')[1], string_split(category_code, '.')[2],
        string_split(category_code, '.')[3], string_split(category_code, '.')[4]
    FROM late_events
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
        AND category_code IS NOT NULL AND brand IS NOT NULL AND NOT isnan(price)
        AND user_id IS NOT NULL AND user_session IS NOT NULL
    EXCEPT
    SELECT * EXCLUDE (year, month, day) FROM cleaned_events
), merged AS (
    SELECT year, month, day, event_type, price, false AS added FROM cleaned_events
    UNION ALL
    SELECT year(event_time)::INT, month(event_time)::INT, day(event_time)::INT, event_type, price,
        true
    FROM lacking
)
SELECT year, month, day, count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added, count(*) AS rows_after,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue_after
FROM merged
GROUP BY ALL
