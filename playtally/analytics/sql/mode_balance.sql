WITH first_match_events AS (
    SELECT *, lower(event_type) AS kind FROM game_events
    WHERE player_id IS NOT NULL AND match_id IS NOT NULL AND event_time_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, match_id, kind ORDER BY event_time_utc, event_id) = 1
)
SELECT s.game_mode, s.level,
    count(*) AS started,
    count(e.event_id) AS finished,
    count(*) FILTER (e.match_outcome = 'win') AS wins,
    count(*) FILTER (e.match_outcome = 'loss') AS losses,
    count(*) FILTER (e.match_outcome = 'draw') AS draws,
    wins / nullif(finished, 0) AS win_rate,
    avg(epoch(e.event_time_utc - s.event_time_utc)) AS mean_seconds,
    avg(e.soft_delta) AS mean_reward
FROM first_match_events s LEFT JOIN first_match_events e
    ON e.player_id = s.player_id AND e.match_id = s.match_id
    AND e.kind = 'match_end' AND e.event_time_utc >= s.event_time_utc
WHERE s.kind = 'match_start'
GROUP BY s.game_mode, s.level
