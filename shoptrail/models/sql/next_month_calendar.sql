WITH months AS (
    SELECT DISTINCT date_trunc('month', event_time)::DATE AS month_start FROM cleaned_events
), dates AS (
    SELECT month_start, unnest(range(
        month_start + INTERVAL 1 MONTH, month_start + INTERVAL 2 MONTHS, INTERVAL 1 DAY
    ))::DATE AS forecast_date
    FROM months
)
SELECT *, dayofweek(forecast_date)::INT + 1 AS day_of_week,
    (day_of_week IN (1, 7))::INT AS is_weekend, day(forecast_date) AS day
FROM dates
