WITH volumes AS (
    SELECT event_time::DATE AS date_id, sum(copies)::BIGINT AS rows_seen, count(*) AS distinct_seen
    FROM (SELECT * EXCLUDE (year, month, day), count(*) AS copies FROM cleaned_events GROUP BY ALL)
    GROUP BY ALL
), months AS (
    SELECT date_trunc('month', date_id) AS month_start, median(distinct_seen) AS usual_events,
        sum(distinct_seen) AS total
    FROM volumes
    GROUP BY ALL
), busiest AS (
    FROM months ORDER BY total DESC, usual_events DESC LIMIT 1
), calendar AS (
    SELECT usual_events,
        10 * total <= (SELECT total FROM busiest)
            AND 2 * usual_events < (SELECT usual_events FROM busiest) AS is_stray,
        unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS date_id
    FROM months
)
SELECT date_id, coalesce(rows_seen, 0) AS events, coalesce(distinct_seen, 0) AS distinct_events,
    usual_events,
    CASE
        WHEN is_stray THEN 'stray'
        WHEN events = 0 THEN 'missing'
        WHEN events >= 1.5 * distinct_events THEN 'doubled'
        WHEN 2 * distinct_events < usual_events THEN 'thin'
        WHEN distinct_events > 2 * usual_events THEN 'surge'
        ELSE 'normal'
    END AS status
FROM calendar
LEFT JOIN volumes USING (date_id)
