WITH dated_events AS (
    SELECT DISTINCT * FROM game_events
    WHERE player_id IS NOT NULL AND event_time_utc IS NOT NULL
), spaced AS (
    SELECT *, event_time_utc - lag(event_time_utc) OVER (PARTITION BY player_id ORDER BY event_time_utc) AS pause
    FROM dated_events
), numbered AS (
    SELECT *, count(*) FILTER (epoch(pause) > 1800) OVER (PARTITION BY player_id ORDER BY event_time_utc) AS burst
    FROM spaced
)
SELECT player_id, min(event_time_utc) AS burst_start, max(event_time_utc) AS burst_end,
    count(*) AS event_count, count(DISTINCT session_id) AS session_count
FROM numbered
GROUP BY player_id, burst
