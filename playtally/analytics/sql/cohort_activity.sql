WITH enrolments AS (
    SELECT DISTINCT experiment_name, variant, player_id FROM experiment_assignments
), first_days AS (
    SELECT player_id, min(session_start_utc)::DATE AS first_day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
    GROUP BY player_id
), session_days AS (
    SELECT DISTINCT session_id, player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
)
SELECT experiment_name, variant, player_id, first_day, session_id, day
FROM enrolments JOIN first_days USING (player_id) JOIN session_days USING (player_id)
