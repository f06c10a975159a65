WITH december AS (
    SELECT * FROM cleaned_events WHERE year = 2019 AND month = 12
)
SELECT 'fact_events' AS table_name, count(*) AS row_count,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM december
UNION ALL
SELECT 'fact_summary', count(DISTINCT product_id),
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)
FROM december
UNION ALL
SELECT 'dim_date', count(DISTINCT event_time::DATE), NULL FROM december
UNION ALL
SELECT 'dim_time', count(DISTINCT hour(event_time)), NULL FROM december
UNION ALL
SELECT 'dim_product', count(DISTINCT [product_id, category_id]), NULL FROM december
UNION ALL
SELECT 'dim_category', count(DISTINCT [
    category_id, category_level_1, category_level_2, category_level_3, category_level_4
]), NULL
FROM december
UNION ALL
SELECT 'dim_event_type', 3, NULL
UNION ALL
SELECT 'predicted_revenue', if(count(*) > 0, 31, 0), NULL FROM december
