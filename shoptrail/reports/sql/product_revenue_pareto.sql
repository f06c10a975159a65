WITH sales AS (
    SELECT product_id, sum(price::VARCHAR::DECIMAL(18, 2)) AS amount
    FROM cleaned_events
    WHERE event_type = 'purchase'
    GROUP BY product_id
    HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER in_order AS position, sum(amount) OVER in_order AS so_far,
        sum(amount) OVER () AS total
    FROM sales
    WINDOW in_order AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, position, amount::DOUBLE AS revenue, so_far::DOUBLE / total AS cumulative_share,
    CASE WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
        WHEN (so_far - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
