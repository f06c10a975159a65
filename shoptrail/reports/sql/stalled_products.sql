WITH so_far AS (
    FROM cleaned_events WHERE event_time::DATE <= DATE '2019-12-31'
), sold AS (
    SELECT product_id, max(event_time)::DATE AS last_sold_on, count(*) AS purchases
    FROM so_far
    WHERE event_type = 'purchase'
    GROUP BY ALL
), viewed AS (
    SELECT sold.*, count(*) FILTER (event_time::DATE <= last_sold_on) AS views_until,
        count(*) FILTER (event_time::DATE > last_sold_on) AS views_since
    FROM sold
    JOIN so_far USING (product_id)
    WHERE event_type = 'view'
    GROUP BY ALL
)
SELECT *, least(
        pow(1 - views_since / (purchases + views_until + views_since), purchases),
        pow(1 - purchases / (purchases + views_until + views_since), views_since)
    ) AS chance, chance < 0.01 AS is_stalled
FROM viewed
WHERE views_since > 0
