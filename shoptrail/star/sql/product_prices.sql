SELECT DISTINCT product_id, brand, category_id, price AS price_current
FROM cleaned_events
