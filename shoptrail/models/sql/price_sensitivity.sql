WITH observations AS (
    SELECT category_level_1, product_id, ln(min(price)) AS x,
        (count(*) FILTER (event_type = 'purchase') > 0)::INT AS y
    FROM cleaned_events
    WHERE price > 0
    GROUP BY category_level_1, product_id, user_session
), centred AS (
    SELECT *, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy,
        min(x) OVER own < max(x) OVER own AS repriced
    FROM observations
    WINDOW own AS (PARTITION BY category_level_1, product_id)
)
SELECT category_level_1, count(*) AS observations,
    count(DISTINCT product_id) FILTER (repriced) AS repriced_products,
    sum(dx * dy) FILTER (repriced) / sum(dx * dx) FILTER (repriced) AS slope
FROM centred
GROUP BY category_level_1
