WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), spans AS (
    SELECT player_id, min(day) AS first_day, max(day) AS last_day FROM player_days GROUP BY player_id
), ages AS (
    SELECT *, unnest(generate_series(0, (SELECT max(day) FROM player_days) - first_day)) AS age FROM spans
)
SELECT first_day AS cohort_first_day, age::INTEGER AS age_days,
    count(*) AS cohort_size,
    count(p.day) AS active,
    count(*) FILTER (last_day - first_day >= age) AS still_playing,
    active / cohort_size AS retention
FROM ages a LEFT JOIN player_days p ON p.player_id = a.player_id AND p.day = first_day + age::INTEGER
GROUP BY first_day, age
