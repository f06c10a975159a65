WITH kept AS (
    SELECT DISTINCT * FROM raw_events
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
        AND category_code IS NOT NULL AND brand IS NOT NULL AND NOT isnan(price)
        AND user_id IS NOT NULL AND user_session IS NOT NULL
        AND month(event_time) = file_month
)
SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session,
    string_split(category_code, '.')[1] AS category_level_1,
    string_split(category_code, '.')[2] AS category_level_2,
    string_split(category_code, '.')[3] AS category_level_3,
    string_split(category_code, '.')[4] AS category_level_4,
    year(event_time)::INT AS year, month(event_time)::INT AS month, day(event_time)::INT AS day,
    file_year, file_month
FROM kept
