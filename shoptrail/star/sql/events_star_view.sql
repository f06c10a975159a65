WITH price_sums AS (
    SELECT product_id, category_id, brand, count(*) AS n,
        sum((price::VARCHAR::DECIMAL(24, 10) * 10000000000)::HUGEINT) AS units
    FROM (SELECT DISTINCT product_id, category_id, brand, price FROM cleaned_events)
    GROUP BY ALL
), mean_prices AS (
    SELECT product_id, category_id, brand,
        sign(units) * ((abs(units) + n * 50000000) // (n * 100000000)) / 100 AS price
    FROM price_sums
), products AS (
    SELECT * FROM mean_prices
    QUALIFY row_number() OVER (PARTITION BY product_id, category_id ORDER BY brand) = 1
), paths AS (
    SELECT category_id, category_level_1, category_level_2, category_level_3, category_level_4
    FROM cleaned_events
    QUALIFY 1 = row_number() OVER (
        PARTITION BY category_id
        ORDER BY category_level_1, category_level_2 NULLS FIRST, category_level_3 NULLS FIRST,
            category_level_4 NULLS FIRST
    )
)
SELECT event_time::DATE AS date_id, dayname(event_time) AS day_name, hour(event_time)::INT AS hour,
    CASE WHEN hour(event_time) BETWEEN 6 AND 11 THEN 'Morning'
        WHEN hour(event_time) BETWEEN 12 AND 17 THEN 'Afternoon'
        WHEN hour(event_time) BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS hour_group,
    user_id, product_id, category_id,
    if(event_type IN ('view', 'cart', 'purchase'), event_type, NULL) AS event_type_name,
    products.brand, products.price AS product_price, paths.* EXCLUDE (category_id),
    if(event_type = 'purchase', cleaned_events.price, 0) AS revenue
FROM cleaned_events
JOIN products USING (product_id, category_id)
JOIN paths USING (category_id)
