SELECT year, month, day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    coalesce(sum(price * copies) FILTER (event_type = 'purchase'), 0) AS revenue_before,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue_after,
    rows_after < rows_before AS repaired
FROM (SELECT *, count(*) AS copies FROM cleaned_events GROUP BY ALL)
GROUP BY year, month, day
