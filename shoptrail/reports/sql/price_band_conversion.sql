WITH banded AS (
    SELECT *, 1 + 4 * (rank() OVER (PARTITION BY category_level_1 ORDER BY price) - 1)
        // count(*) OVER (PARTITION BY category_level_1) AS quartile
    FROM cleaned_events
)
SELECT category_level_1, quartile::INT AS band, min(price) AS min_price, max(price) AS max_price,
    count(*) FILTER (event_type = 'view') AS "view",
    count(*) FILTER (event_type = 'cart') AS cart,
    count(*) FILTER (event_type = 'purchase') AS purchase,
    (20000 * purchase + "view" + cart) // nullif(2 * ("view" + cart), 0) / 100
        AS purchase_conversion
FROM banded
GROUP BY category_level_1, quartile
