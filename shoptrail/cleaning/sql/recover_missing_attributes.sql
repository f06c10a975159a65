WITH brands AS (
    SELECT product_id, brand AS usual_brand FROM raw_events
    WHERE brand IS NOT NULL
    GROUP BY product_id, brand
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, brand) = 1
), codes AS (
    SELECT category_id, category_code AS usual_code FROM raw_events
    WHERE category_code IS NOT NULL
    GROUP BY category_id, category_code
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_code) = 1
)
SELECT file_year, file_month, event_time, event_type, product_id, category_id,
    coalesce(category_code, usual_code) AS category_code,
    coalesce(brand, usual_brand) AS brand,
    price, user_id, user_session,
    coalesce(category_code, usual_code) IS NOT NULL AND coalesce(brand, usual_brand) IS NOT NULL
        AS recovered
FROM raw_events
LEFT JOIN brands USING (product_id)
LEFT JOIN codes USING (category_id)
WHERE brand IS NULL OR category_code IS NULL
