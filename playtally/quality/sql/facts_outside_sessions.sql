WITH current_sessions AS (
    SELECT * FROM sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
        AND player_id IS NOT NULL AND session_start_utc IS NOT NULL
), facts AS (
    SELECT 'game_events' AS table_name, event_id AS row_id, session_id, player_id, event_time_utc AS moment
    FROM game_events
    UNION
    SELECT 'purchases', purchase_id, session_id, player_id, purchase_time_utc FROM purchases
)
SELECT table_name, row_id, session_id,
    CASE WHEN f.player_id <> s.player_id THEN 'other_player'
        WHEN moment < session_start_utc THEN 'before_start'
        WHEN moment > session_end_utc THEN 'after_end' END AS problem,
    CASE problem WHEN 'before_start' THEN epoch_us(session_start_utc) - epoch_us(moment)
        WHEN 'after_end' THEN epoch_us(moment) - epoch_us(session_end_utc) END // 1000000 AS seconds_outside
FROM facts f JOIN current_sessions s USING (session_id)
WHERE problem IS NOT NULL
