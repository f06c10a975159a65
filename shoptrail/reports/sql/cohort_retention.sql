WITH cohorts AS (
    SELECT user_id, date_trunc('week', min(event_time))::DATE AS cohort_week
    FROM cleaned_events
    GROUP BY user_id
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, ((event_time::DATE - cohort_week) // 7)::INT AS week_number, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM cleaned_events
JOIN cohorts USING (user_id)
JOIN sizes USING (cohort_week)
GROUP BY 1, 2, 3
