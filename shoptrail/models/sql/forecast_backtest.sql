WITH points AS (
    SELECT event_time::DATE AS date_id, date_trunc('month', date_id)::DATE AS month_start,
        day(date_id) AS x1, dayofweek(date_id) + 1 AS x2, (dayofweek(date_id) IN (0, 6))::INT AS x3,
        coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS y
    FROM cleaned_events
    GROUP BY date_id
), moments AS (
    SELECT month_start, count(*) AS dates, avg(y) AS mean_y,
        avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3,
        var_pop(x1) AS a, covar_pop(x1, x2) AS b, covar_pop(x1, x3) AS c,
        var_pop(x2) AS e, covar_pop(x2, x3) AS f, var_pop(x3) AS i,
        covar_pop(x1, y) AS p, covar_pop(x2, y) AS q, covar_pop(x3, y) AS r
    FROM points
    GROUP BY ALL
), models AS (
    SELECT month_start, dates, mean_y,
        a * (e * i - f * f) - b * (b * i - f * c) + c * (b * f - e * c) AS det,
        (p * (e * i - f * f) - b * (q * i - f * r) + c * (q * f - e * r)) / det AS w1,
        (a * (q * i - f * r) - p * (b * i - f * c) + c * (b * r - q * c)) / det AS w2,
        (a * (e * r - q * f) - b * (b * r - q * c) + p * (b * f - e * c)) / det AS w3,
        mean_y - w1 * m1 - w2 * m2 - w3 * m3 AS w0
    FROM moments
)
SELECT models.month_start, count(*) AS test_dates,
    avg(abs(w0 + w1 * x1 + w2 * x2 + w3 * x3 - y)) AS mae,
    sqrt(avg(pow(w0 + w1 * x1 + w2 * x2 + w3 * x3 - y, 2))) AS rmse,
    avg(abs(mean_y - y)) AS baseline_mae
FROM models
JOIN points ON points.month_start = models.month_start + INTERVAL 1 MONTH
WHERE dates >= 24
GROUP BY ALL
