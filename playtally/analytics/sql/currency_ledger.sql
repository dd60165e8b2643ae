WITH dated_events AS (
    SELECT DISTINCT * FROM game_events
    WHERE player_id IS NOT NULL AND event_time_utc IS NOT NULL
), entries AS (
    SELECT event_id, player_id, event_time_utc,
        coalesce(soft_delta, 0) + coalesce(soft_currency_purchased, 0) AS soft_change,
        coalesce(hard_delta, 0) AS hard_change
    FROM dated_events
)
SELECT *,
    (sum(soft_change) OVER history)::BIGINT AS soft_balance,
    (sum(hard_change) OVER history)::BIGINT AS hard_balance,
    soft_balance < 0 OR hard_balance < 0 AS overdrawn
FROM entries
WHERE soft_change <> 0 OR hard_change <> 0
WINDOW history AS (PARTITION BY player_id ORDER BY event_time_utc, event_id)
