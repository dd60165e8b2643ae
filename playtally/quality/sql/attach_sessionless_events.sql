WITH current_sessions AS (
    SELECT * FROM sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
        AND player_id IS NOT NULL AND session_start_utc IS NOT NULL
)
SELECT event_id, e.player_id, event_time_utc,
    first(s.session_id ORDER BY session_start_utc DESC, s.session_id DESC) AS session_id,
    count(s.session_id) AS candidates
FROM (SELECT DISTINCT * FROM game_events WHERE session_id IS NULL) e
LEFT JOIN current_sessions s
    ON s.player_id = e.player_id AND event_time_utc BETWEEN session_start_utc AND session_end_utc
GROUP BY 1, 2, 3
