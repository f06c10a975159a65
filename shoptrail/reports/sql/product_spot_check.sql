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
)
SELECT * FROM products
WHERE product_id = (
    SELECT product_id FROM products GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1
)
