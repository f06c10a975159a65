-- Cramer's rule, which holds where the fit is unique.
WITH december AS (
    SELECT * FROM cleaned_events WHERE year = 2019 AND month = 12
), sales AS (
    SELECT brand, event_time::DATE AS date_id, sum(price) AS amount
    FROM december
    WHERE event_type = 'purchase'
    GROUP BY ALL
), grid AS (
    SELECT brand, unnest((SELECT list(DISTINCT event_time::DATE) FROM december)) AS date_id
    FROM (SELECT DISTINCT brand FROM sales)
), points AS (
    SELECT brand, coalesce(amount, 0) AS y,
        day(date_id) AS x1, dayofweek(date_id) + 1 AS x2, (dayofweek(date_id) IN (0, 6))::INT AS x3
    FROM grid
    LEFT JOIN sales USING (brand, date_id)
), moments AS (
    SELECT brand, count(*) AS dates, avg(y) AS mean_y,
        avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3,
        var_pop(x1) AS a, covar_pop(x1, x2) AS b, covar_pop(x1, x3) AS c,
        var_pop(x2) AS e, covar_pop(x2, x3) AS f, var_pop(x3) AS i,
        covar_pop(x1, y) AS p, covar_pop(x2, y) AS q, covar_pop(x3, y) AS r
    FROM points
    GROUP BY ALL
), models AS (
    SELECT brand, dates, mean_y,
        a * (e * i - f * f) - b * (b * i - f * c) + c * (b * f - e * c) AS det,
        (p * (e * i - f * f) - b * (q * i - f * r) + c * (q * f - e * r)) / det AS w1,
        (a * (q * i - f * r) - p * (b * i - f * c) + c * (b * r - q * c)) / det AS w2,
        (a * (e * r - q * f) - b * (b * r - q * c) + p * (b * f - e * c)) / det AS w3,
        mean_y - w1 * m1 - w2 * m2 - w3 * m3 AS w0
    FROM moments
), january AS (
    SELECT *, DATE '2020-01-01' + unnest(range(31))::INT AS forecast_date FROM models
)
SELECT brand, forecast_date,
    w0 + w1 * day(forecast_date) + w2 * (dayofweek(forecast_date) + 1)
        + w3 * (dayofweek(forecast_date) IN (0, 6))::INT AS predicted_revenue
FROM january
