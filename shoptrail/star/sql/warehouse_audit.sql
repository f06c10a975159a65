WITH weighted AS (
    SELECT *,
        count(DISTINCT category_id) OVER (PARTITION BY year, month, product_id) AS listings,
        count(DISTINCT [category_level_1, category_level_2, category_level_3, category_level_4])
            OVER (PARTITION BY year, month, category_id) AS paths
    FROM cleaned_events
)
SELECT year, month, count(*) AS facts,
    count(*) FILTER ((event_type IN ('view', 'cart', 'purchase')) IS NOT TRUE) AS untyped_facts,
    count(*) FILTER (event_type = 'purchase' AND price <= 0) AS unpriced_purchases,
    max(event_time)::DATE - min(event_time)::DATE + 1 - count(DISTINCT event_time::DATE)
        AS missing_dates,
    count(DISTINCT product_id) FILTER (listings > 1) AS ambiguous_products,
    count(DISTINCT category_id) FILTER (paths > 1) AS ambiguous_categories,
    sum(listings)::BIGINT AS product_join_rows,
    coalesce(sum(price * listings) FILTER (event_type = 'purchase'), 0) AS product_join_revenue,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM weighted
GROUP BY year, month
