SELECT *
FROM raw_events
WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
    AND category_code IS NOT NULL AND brand IS NOT NULL AND NOT isnan(price)
    AND user_id IS NOT NULL AND user_session IS NOT NULL
