SELECT product_id,
    count(*) FILTER (event_type = 'view') AS "view",
    count(*) FILTER (event_type = 'cart') AS cart,
    count(*) FILTER (event_type = 'purchase') AS purchase
FROM cleaned_events
GROUP BY product_id
