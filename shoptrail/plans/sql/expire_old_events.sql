SELECT year, month, day,
    if((year, month) < (2019, 12), 0, count(*)) AS stored_rows,
    if((year, month) < (2019, 12), count(DISTINCT product_id), 0) AS archive_rows,
    count(*) AS events,
    count(*) FILTER (event_type = 'view') AS "view",
    count(*) FILTER (event_type = 'cart') AS cart,
    count(*) FILTER (event_type = 'purchase') AS purchase,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM cleaned_events
GROUP BY year, month, day
