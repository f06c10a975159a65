WITH kept AS (
    SELECT DISTINCT * EXCLUDE (file_year, file_month) FROM raw_events
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
        AND category_code IS NOT NULL AND brand IS NOT NULL AND NOT isnan(price)
        AND user_id IS NOT NULL AND user_session IS NOT NULL
)
SELECT product_id,
    count(*) FILTER (event_type = 'view') AS "view",
    count(*) FILTER (event_type = 'cart') AS cart,
    count(*) FILTER (event_type = 'purchase') AS purchase,
    "view" + cart + purchase AS total_events,
    (20000 * purchase + "view" + cart) // nullif(2 * ("view" + cart), 0) / 100
        AS purchase_conversion,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS total_revenue
FROM kept
GROUP BY product_id
