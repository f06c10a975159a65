SELECT *, lag(category_id) OVER in_order AS surrounding_category_id
FROM (SELECT DISTINCT product_id, event_time, category_id FROM cleaned_events)
WINDOW in_order AS (PARTITION BY product_id ORDER BY event_time, category_id)
QUALIFY surrounding_category_id = lead(category_id) OVER in_order
    AND surrounding_category_id <> category_id
