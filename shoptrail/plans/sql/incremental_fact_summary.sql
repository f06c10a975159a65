SELECT product_id,
    count(*) FILTER (event_type = 'view') AS "view",
    count(*) FILTER (event_type = 'cart') AS cart,
    count(*) FILTER (event_type = 'purchase') AS purchase,
    "view" + cart + purchase AS total_events,
    (20000 * purchase + "view" + cart) // nullif(2 * ("view" + cart), 0) / 100
        AS purchase_conversion,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS total_revenue,
    count(DISTINCT [year, month]) AS months_seen
FROM cleaned_events
GROUP BY product_id
