WITH labelled AS (
    SELECT *, dayname(event_time) AS weekday,
        CASE WHEN hour(event_time) BETWEEN 6 AND 11 THEN 'Morning'
            WHEN hour(event_time) BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN hour(event_time) BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS day_part
    FROM cleaned_events
)
SELECT coalesce(weekday, 'All') AS day_name, coalesce(day_part, 'All') AS hour_group,
    count(*) AS events, count(DISTINCT user_session) AS sessions,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM labelled
GROUP BY CUBE (weekday, day_part)
HAVING count(*) > 0
