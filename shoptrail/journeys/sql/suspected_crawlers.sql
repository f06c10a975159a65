WITH actions AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING
    ) AS recent
    FROM (SELECT DISTINCT user_id, event_time, event_type, product_id FROM cleaned_events)
), peaks AS (
    SELECT user_id, max(recent) AS peak_actions,
        first(event_time ORDER BY recent DESC, event_time) AS peak_time,
        count(*) AS actions, count(*) FILTER (event_type = 'purchase') AS purchases
    FROM actions
    GROUP BY user_id
), tokens AS (
    SELECT user_id, count(DISTINCT user_session) AS sessions FROM cleaned_events GROUP BY user_id
)
SELECT * FROM peaks JOIN tokens USING (user_id) WHERE peak_actions >= 15
