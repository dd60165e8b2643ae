WITH dated_events AS (
    SELECT DISTINCT * FROM game_events
    WHERE player_id IS NOT NULL AND event_time_utc IS NOT NULL
)
SELECT player_id,
    count(*) AS event_count,
    min(event_time_utc) AS first_event_at,
    max(event_time_utc) AS last_event_at,
    last(level ORDER BY event_time_utc, event_id) FILTER (level IS NOT NULL) AS level,
    sum(coalesce(soft_delta, 0) + coalesce(soft_currency_purchased, 0))::BIGINT AS soft_balance,
    sum(coalesce(hard_delta, 0))::BIGINT AS hard_balance
FROM dated_events
GROUP BY player_id
