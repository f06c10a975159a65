WITH paths AS (
    SELECT category_id, category_level_1, category_level_2, category_level_3, category_level_4,
        count(*) AS events, count(DISTINCT product_id) AS products,
        min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM cleaned_events
    GROUP BY ALL
)
SELECT *, 1 = row_number() OVER (
    PARTITION BY category_id
    ORDER BY last_seen DESC, category_level_1, category_level_2 NULLS FIRST,
        category_level_3 NULLS FIRST, category_level_4 NULLS FIRST
) AS is_current
FROM paths
QUALIFY count(*) OVER (PARTITION BY category_id) > 1
