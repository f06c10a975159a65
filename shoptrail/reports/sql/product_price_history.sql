WITH instants AS (
    SELECT product_id, event_time, max(price) AS price FROM cleaned_events GROUP BY ALL
), changes AS (
    SELECT * FROM instants
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_time)
), versions AS (
    SELECT product_id, row_number() OVER in_order AS version, price, event_time AS valid_from,
        lead(event_time) OVER in_order AS valid_to
    FROM changes
    WINDOW in_order AS (PARTITION BY product_id ORDER BY event_time)
)
SELECT versions.*, count(*) AS events
FROM cleaned_events
ASOF JOIN versions ON cleaned_events.product_id = versions.product_id AND event_time >= valid_from
GROUP BY ALL
