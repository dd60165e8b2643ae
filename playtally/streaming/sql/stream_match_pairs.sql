WITH first_match_events AS (
    SELECT *, lower(event_type) AS kind FROM game_events
    WHERE player_id IS NOT NULL AND match_id IS NOT NULL AND event_time_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, match_id, kind ORDER BY event_time_utc, event_id) = 1
)
SELECT player_id, match_id,
    CASE WHEN s.event_id IS NULL THEN 'no_start'
        WHEN epoch(e.event_time_utc - s.event_time_utc) BETWEEN 0 AND 3600 THEN 'completed'
        ELSE 'abandoned' END AS status,
    s.event_time_utc AS started_at, e.event_time_utc AS ended_at, s.game_mode, e.match_outcome
FROM (FROM first_match_events WHERE kind = 'match_start') s
FULL JOIN (FROM first_match_events WHERE kind = 'match_end') e USING (player_id, match_id)
