WITH enrolments AS (
    SELECT DISTINCT experiment_name, variant, player_id FROM experiment_assignments
), first_days AS (
    SELECT player_id, min(session_start_utc)::DATE AS first_day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
    GROUP BY player_id
), player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
)
SELECT experiment_name, variant, strftime(first_day, '%Y-%m-%d') AS cohort_first_day,
    count(DISTINCT player_id) AS cohort_size,
    count(*) FILTER (day = first_day + 1) AS day1_active,
    count(*) FILTER (day = first_day + 7) AS day7_active,
    count(*) FILTER (day = first_day + 30) AS day30_active,
    day1_active / cohort_size AS d1_retention,
    day7_active / cohort_size AS d7_retention,
    day30_active / cohort_size AS d30_retention
FROM enrolments JOIN first_days USING (player_id) JOIN player_days USING (player_id)
GROUP BY experiment_name, variant, first_day
ORDER BY experiment_name, variant, first_day
