SELECT received_at::DATE AS received_date,
    CASE WHEN event_time IS NULL THEN 'no_time' WHEN received_at < event_time THEN 'future'
        WHEN received_at <= event_time + INTERVAL 168 HOURS THEN 'accepted'
        ELSE 'too_late' END AS route,
    count(*) AS events,
    floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000)::BIGINT AS max_delay_seconds
FROM late_events
GROUP BY ALL
