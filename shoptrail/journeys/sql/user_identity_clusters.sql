WITH RECURSIVE memberships AS MATERIALIZED (
    SELECT DISTINCT user_session, user_id FROM cleaned_events
), links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM memberships AS a
    JOIN memberships AS b USING (user_session)
), reach (user_id, other) AS (
    SELECT user_id, other FROM links
    UNION
    SELECT reach.user_id, links.other FROM reach JOIN links ON reach.other = links.user_id
), labels AS (
    SELECT user_id, min(other) AS cluster_id FROM reach GROUP BY user_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT user_id) AS cluster_users,
        count(DISTINCT user_session) AS cluster_sessions
    FROM labels
    JOIN memberships USING (user_id)
    GROUP BY cluster_id
)
SELECT user_id, cluster_id, cluster_users, cluster_sessions
FROM labels
JOIN clusters USING (cluster_id)
