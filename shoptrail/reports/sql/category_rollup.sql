WITH placed AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM cleaned_events
), nodes AS (
    SELECT *, [category_level_1, category_level_2, category_level_3, category_level_4][:depth]
        AS path
    FROM placed
)
SELECT depth, path[1] AS category_level_1, path[2] AS category_level_2,
    path[3] AS category_level_3, path[4] AS category_level_4,
    count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM nodes
WHERE list_count(path) = depth
GROUP BY depth, path
