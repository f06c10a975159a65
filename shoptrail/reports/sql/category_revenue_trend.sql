WITH months AS (
    SELECT DISTINCT date_trunc('month', event_time)::DATE AS month_start FROM cleaned_events
), calendar AS (
    SELECT flatten(list(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)))
    FROM months
), grid AS (
    SELECT category_level_1, unnest((FROM calendar))::DATE AS date_id
    FROM (SELECT DISTINCT category_level_1 FROM cleaned_events)
), sales AS (
    SELECT category_level_1, event_time::DATE AS date_id,
        sum(price::VARCHAR::DECIMAL(18, 2)) AS amount
    FROM cleaned_events
    WHERE event_type = 'purchase'
    GROUP BY ALL
)
SELECT category_level_1, date_id, coalesce(amount, 0)::DOUBLE AS revenue,
    coalesce(sum(amount) OVER (
        PARTITION BY category_level_1 ORDER BY date_id RANGE INTERVAL 6 DAYS PRECEDING
    ), 0)::DOUBLE / 7 AS average_7d,
    coalesce(sum(amount) OVER (
        PARTITION BY category_level_1, last_day(date_id) ORDER BY date_id
    ), 0)::DOUBLE AS month_to_date
FROM grid
LEFT JOIN sales USING (category_level_1, date_id)
