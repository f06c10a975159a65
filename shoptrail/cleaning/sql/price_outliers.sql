WITH usual AS (
    SELECT product_id, price AS usual_price FROM cleaned_events
    WHERE price > 0
    GROUP BY product_id, price
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, price) = 1
)
SELECT product_id, price, usual_price, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM cleaned_events
LEFT JOIN usual USING (product_id)
WHERE price <= 0 OR price >= 10 * usual_price OR 10 * price <= usual_price
GROUP BY product_id, price, usual_price
