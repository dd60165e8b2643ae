WITH current_sessions AS (
    SELECT * FROM sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
        AND player_id IS NOT NULL AND session_start_utc IS NOT NULL
)
SELECT session_start_utc::DATE AS day, platform, client_version,
    count(*) AS session_count,
    count(DISTINCT player_id) AS players,
    count(*) / sum(count(*)) OVER (PARTITION BY day, platform) AS session_share,
    count(*) - count(session_end_utc) AS unclosed
FROM current_sessions
GROUP BY day, platform, client_version
