WITH sales AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, category_level_1, product_id,
        count(*) AS purchases, sum(price::VARCHAR::DECIMAL(18, 2)) AS amount
    FROM cleaned_events
    WHERE event_type = 'purchase'
    GROUP BY ALL
)
SELECT month_start, category_level_1,
    row_number() OVER (
        PARTITION BY month_start, category_level_1 ORDER BY amount DESC, product_id
    )::INT AS position,
    product_id, purchases, amount::DOUBLE AS revenue
FROM sales
QUALIFY position <= 10
