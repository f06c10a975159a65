WITH december AS (
    SELECT * FROM cleaned_events WHERE year = 2019 AND month = 12
), price_sums AS (
    SELECT product_id, category_id, brand, count(*) AS n,
        sum((price::VARCHAR::DECIMAL(24, 10) * 10000000000)::HUGEINT) AS units
    FROM (SELECT DISTINCT product_id, category_id, brand, price FROM december)
    GROUP BY ALL
), mean_prices AS (
    SELECT product_id, category_id, brand,
        sign(units) * ((abs(units) + n * 50000000) // (n * 100000000)) / 100 AS price
    FROM price_sums
), products AS (
    SELECT * FROM mean_prices
    QUALIFY row_number() OVER (PARTITION BY product_id, category_id ORDER BY brand) = 1
)
SELECT product_id, category_id,
    coalesce(products.brand, stored.brand) AS brand,
    coalesce(products.price, stored.price) AS price,
    CASE
        WHEN stored.brand IS NULL THEN 'inserted'
        WHEN products.brand IS NULL THEN 'kept'
        WHEN products.brand = stored.brand AND products.price = stored.price THEN 'unchanged'
        ELSE 'updated'
    END AS status
FROM products
FULL JOIN stored_products AS stored USING (product_id, category_id)
