WITH arrivals AS (
    SELECT 'sessions' AS table_name, session_id AS row_id, session_start_utc AS moment, received_at FROM sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at) = 1
    UNION
    SELECT 'game_events', event_id, event_time_utc, received_at FROM game_events
    UNION
    SELECT 'purchases', purchase_id, purchase_time_utc, received_at FROM purchases
)
SELECT table_name, moment::DATE AS day,
    count(*) AS row_count,
    count(*) FILTER (delay < 0) AS from_future,
    count(*) FILTER (delay > 3600) AS over_1h,
    count(*) FILTER (delay > 86400) AS over_24h,
    max(delay) AS max_delay_sec
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(moment)) / 1000000)::BIGINT AS delay FROM arrivals)
WHERE moment IS NOT NULL
GROUP BY ALL
