SELECT player_id, min(session_start_utc)::DATE AS first_day
FROM sessions
WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
GROUP BY player_id
