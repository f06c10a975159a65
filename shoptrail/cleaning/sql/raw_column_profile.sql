WITH cells AS (
    SELECT file_year, file_month,
        unnest(['event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand',
            'price', 'user_id', 'user_session']) AS column_name,
        unnest([event_time::VARCHAR, event_type, product_id, category_id, category_code, brand,
            CASE WHEN price = 0 THEN '0' WHEN NOT isnan(price) THEN price::VARCHAR END,
            user_id, user_session]) AS cell
    FROM raw_events
)
SELECT file_year, file_month, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    (max(length(cell)) FILTER (column_name NOT IN ('event_time', 'price')))::INT AS max_length,
    null_count > 0 AND column_name NOT IN ('category_code', 'brand') AS breaks_schema
FROM cells
GROUP BY file_year, file_month, column_name
