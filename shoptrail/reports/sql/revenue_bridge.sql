WITH months AS (
    SELECT DISTINCT date_trunc('month', event_time)::DATE AS month_start FROM cleaned_events
), sales AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, category_level_1, product_id,
        count(*) AS units, (100 * sum(price::VARCHAR::DECIMAL(18, 2)))::BIGINT AS cents
    FROM cleaned_events
    WHERE event_type = 'purchase'
    GROUP BY ALL
), earlier AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, category_level_1, product_id,
        cents AS old_cents, cents / units AS old_price
    FROM sales
)
SELECT month_start, category_level_1,
    coalesce(sum(old_cents), 0) / 100 AS previous_revenue,
    coalesce(sum(cents - units * old_price), 0) / 100 AS price_effect,
    coalesce(sum(units * old_price - old_cents), 0) / 100 AS volume_effect,
    coalesce(sum(cents) FILTER (old_cents IS NULL), 0) / 100 AS new_products_effect,
    coalesce(sum(-old_cents) FILTER (cents IS NULL), 0) / 100 AS gone_products_effect,
    coalesce(sum(cents), 0) / 100 AS revenue
FROM sales
FULL JOIN earlier USING (month_start, category_level_1, product_id)
WHERE month_start IN (FROM months) AND (month_start - INTERVAL 1 MONTH)::DATE IN (FROM months)
GROUP BY ALL
