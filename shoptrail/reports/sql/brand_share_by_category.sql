WITH sales AS (
    SELECT category_level_1, brand, count(DISTINCT user_id) AS buyers,
        sum(price::VARCHAR::DECIMAL(18, 2)) AS amount
    FROM cleaned_events
    WHERE event_type = 'purchase'
    GROUP BY ALL
)
SELECT category_level_1, brand, buyers, amount::DOUBLE AS revenue,
    revenue / nullif(sum(amount) OVER (PARTITION BY category_level_1), 0) AS revenue_share,
    rank() OVER (PARTITION BY category_level_1 ORDER BY amount DESC)::INT AS revenue_rank
FROM sales
