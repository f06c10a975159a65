WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week_start FROM cleaned_events
), classed AS (
    SELECT week_start,
        EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.week_start < a.week_start) AS known,
        (user_id, week_start - 7) IN (SELECT (user_id, week_start) FROM active) AS retained
    FROM active a
), lapsed AS (
    SELECT user_id, week_start + 7 AS week_start FROM active EXCEPT FROM active
)
SELECT week_start, count(*) AS active_users, count(*) FILTER (NOT known) AS new_users,
    count(*) FILTER (retained) AS retained_users,
    count(*) FILTER (known AND NOT retained) AS returned_users,
    (SELECT count(*) FROM lapsed WHERE lapsed.week_start = classed.week_start) AS lapsed_users
FROM classed
GROUP BY week_start
UNION ALL
SELECT week_start, 0, 0, 0, 0, count(*)
FROM lapsed
WHERE week_start NOT IN (SELECT week_start FROM active)
    AND week_start < (SELECT max(week_start) FROM active)
GROUP BY week_start
