WITH buyers AS (
    SELECT user_id, (DATE '2020-01-01' - max(event_time)::DATE)::INT AS recency_days,
        count(DISTINCT user_session) AS frequency,
        sum(price::VARCHAR::DECIMAL(18, 2))::DOUBLE AS monetary
    FROM cleaned_events
    WHERE event_type = 'purchase' AND event_time::DATE < DATE '2020-01-01'
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
