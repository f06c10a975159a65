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
), tops AS (
    SELECT category_id, min(category_level_1) AS category_level_1 FROM cleaned_events GROUP BY ALL
)
SELECT event_time::DATE AS date_id, hour(event_time)::INT AS hour,
    products.brand, tops.category_level_1,
    count(*) FILTER (event_type = 'view') AS view_count,
    count(*) FILTER (event_type = 'cart') AS cart_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    sum(products.price) FILTER (event_type = 'purchase') AS revenue,
    (20000 * purchase_count + view_count) // nullif(2 * view_count, 0) / 100
        AS conversion_rate_view_to_purchase,
    (20000 * purchase_count + cart_count) // nullif(2 * cart_count, 0) / 100
        AS conversion_rate_cart_to_purchase
FROM cleaned_events
JOIN products USING (product_id, category_id)
JOIN tops USING (category_id)
GROUP BY 1, 2, 3, 4
