WITH months AS (
    SELECT DISTINCT date_trunc('month', event_time)::DATE AS month_start FROM cleaned_events
), sales AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, product_id,
        sum(price::VARCHAR::DECIMAL(18, 2)) AS amount
    FROM cleaned_events
    WHERE event_type = 'purchase'
    GROUP BY ALL
), earlier AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, product_id, amount AS previous
    FROM sales
)
SELECT month_start, product_id,
    coalesce(amount, 0)::DOUBLE AS revenue,
    coalesce(previous, 0)::DOUBLE AS previous_revenue,
    (coalesce(amount, 0) - coalesce(previous, 0))::DOUBLE AS revenue_change,
    CASE WHEN previous IS NULL THEN 'new' WHEN amount IS NULL THEN 'gone'
        WHEN amount > previous THEN 'up' WHEN amount < previous THEN 'down' ELSE 'flat' END AS trend
FROM sales
FULL JOIN earlier USING (month_start, product_id)
WHERE month_start IN (FROM months) AND (month_start - INTERVAL 1 MONTH)::DATE IN (FROM months)
