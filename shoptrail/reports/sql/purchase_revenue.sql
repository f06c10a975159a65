SELECT product_id, sum(price) AS total_revenue
FROM cleaned_events
WHERE event_type = 'purchase'
GROUP BY product_id
