WITH months AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, count(*) AS events,
        count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
        count(DISTINCT user_session) FILTER (event_type = 'purchase') AS orders,
        coalesce(sum(price::VARCHAR::DECIMAL(28, 10)) FILTER (event_type = 'purchase'), 0)::DOUBLE
            AS revenue
    FROM cleaned_events
    GROUP BY ALL
)
SELECT months.*,
    months.revenue / nullif(months.orders, 0) AS average_order_value,
    months.revenue / nullif(earlier.revenue, 0) AS revenue_ratio
FROM months
LEFT JOIN months AS earlier ON earlier.month_start + INTERVAL 1 MONTH = months.month_start
