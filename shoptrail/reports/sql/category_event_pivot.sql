SELECT category_id,
    nullif(count(*) FILTER (event_type = 'view'), 0) AS "view",
    nullif(count(*) FILTER (event_type = 'cart'), 0) AS cart
FROM cleaned_events
GROUP BY category_id
