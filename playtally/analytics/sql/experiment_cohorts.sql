WITH enrolments AS (
    SELECT DISTINCT experiment_name, variant, player_id FROM experiment_assignments
), first_days AS (
    SELECT player_id, min(session_start_utc)::DATE AS first_day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
    GROUP BY player_id
)
SELECT experiment_name, variant, player_id, first_day FROM enrolments JOIN first_days USING (player_id)
