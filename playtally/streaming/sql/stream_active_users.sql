WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), memberships AS (
    SELECT player_id, unnest(['day', 'week', 'month']) AS grain,
        unnest([strftime(day, '%Y-%m-%d'), strftime(day, '%Y-%W'), strftime(day, '%Y-%m')]) AS period
    FROM player_days
)
SELECT grain, period, count(DISTINCT player_id) AS active_players FROM memberships GROUP BY ALL
