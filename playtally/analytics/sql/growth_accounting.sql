WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), player_weeks AS (
    SELECT DISTINCT player_id, date_trunc('week', day)::DATE AS week FROM player_days
), calendar AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM player_weeks
), standings AS (
    SELECT week_start, player_id,
        bool_or(week = week_start) AS this_week,
        bool_or(week = week_start - 7) AS last_week,
        bool_or(week < week_start) AS ever_before
    FROM calendar JOIN player_weeks ON week <= week_start
    GROUP BY ALL
)
SELECT week_start,
    count(*) FILTER (this_week) AS active,
    count(*) FILTER (this_week AND NOT ever_before) AS new_players,
    count(*) FILTER (this_week AND last_week) AS retained,
    count(*) FILTER (this_week AND ever_before AND NOT last_week) AS returned,
    count(*) FILTER (last_week AND NOT this_week) AS lapsed
FROM standings
GROUP BY week_start
