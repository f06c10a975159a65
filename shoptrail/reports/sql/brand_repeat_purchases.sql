WITH occasions AS (
    SELECT DISTINCT brand, user_id, event_time::DATE AS date_id
    FROM cleaned_events
    WHERE event_type = 'purchase'
), gaps AS (
    SELECT *, date_id - lag(date_id) OVER (PARTITION BY brand, user_id ORDER BY date_id) AS gap
    FROM occasions
)
SELECT brand, count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
    repeat_buyers / buyers AS repeat_rate, median(gap::DOUBLE) AS median_gap_days
FROM gaps
GROUP BY brand
