WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
)
SELECT strftime(day, '%Y-%m-%d') AS day, count(*) AS dau FROM player_days GROUP BY 1 ORDER BY 1
