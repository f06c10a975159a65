WITH points AS (
    SELECT hour(event_time) AS x, coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS y
    FROM cleaned_events
    GROUP BY ALL
), line AS (
    SELECT if(count(*) > 1, regr_slope(y, x), 0) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM points
    HAVING count(*) > 0
)
SELECT hour, intercept + slope * hour AS predicted_revenue
FROM (SELECT *, unnest(range(24))::INT AS hour FROM line)
