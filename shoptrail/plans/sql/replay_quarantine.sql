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
), filled AS (
    SELECT event_time, event_type, product_id, category_id, price, user_id, user_session,
        coalesce(brand, usual_brand) AS final_brand,
        string_split(coalesce(category_code, usual_code), '.')[1:4] AS levels,
        brand IS NULL OR category_code IS NULL AS rejected
    FROM (SELECT DISTINCT * FROM raw_events)
    LEFT JOIN brands USING (product_id)
    LEFT JOIN codes USING (category_id)
    WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
        AND user_id IS NOT NULL AND user_session IS NOT NULL AND month(event_time) = file_month
        AND final_brand IS NOT NULL AND levels IS NOT NULL
), kept AS (
    SELECT * EXCLUDE (rejected) FROM filled WHERE NOT rejected
), merged AS (
    SELECT *, false AS added FROM kept
    UNION ALL
    SELECT *, true FROM (SELECT * EXCLUDE (rejected) FROM filled EXCEPT FROM kept)
)
SELECT year(event_time)::INT AS year, month(event_time)::INT AS month, day(event_time)::INT AS day,
    count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue_after
FROM merged
GROUP BY ALL
