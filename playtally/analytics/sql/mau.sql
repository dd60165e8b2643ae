WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
)
SELECT strftime(day, '%Y-%m') AS month, count(DISTINCT player_id) AS mau, strftime(day, '%b') AS month_name
FROM player_days
GROUP BY ALL
ORDER BY month
