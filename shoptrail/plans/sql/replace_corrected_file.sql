WITH deliveries AS (
    SELECT *, if(
        (file_year, file_month) IN (SELECT (file_year, file_month) FROM corrected_events),
        'replaced', 'kept'
    ) AS version
    FROM (FROM raw_events UNION ALL FROM next_year_events)
    UNION ALL
    SELECT *, 'corrected' FROM corrected_events
), stored AS (
    SELECT DISTINCT *, if(event_type = 'purchase', price, 0) AS revenue
    FROM deliveries
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
        AND category_code IS NOT NULL AND brand IS NOT NULL AND NOT isnan(price)
        AND user_id IS NOT NULL AND user_session IS NOT NULL
        AND month(event_time) = file_month
)
SELECT year(event_time)::INT AS year, month(event_time)::INT AS month, day(event_time)::INT AS day,
    count(*) FILTER (version <> 'corrected') AS rows_before,
    count(*) FILTER (version = 'replaced') AS rows_removed,
    count(*) FILTER (version = 'corrected') AS rows_added,
    count(*) FILTER (version <> 'replaced') AS rows_after,
    coalesce(sum(revenue) FILTER (version <> 'corrected'), 0) AS revenue_before,
    coalesce(sum(revenue) FILTER (version <> 'replaced'), 0) AS revenue_after,
    (SELECT count(*) FROM deliveries WHERE version <> 'replaced')
        - (SELECT count(*) FROM stored WHERE version <> 'replaced') AS quarantined_rows
FROM stored
GROUP BY 1, 2, 3
