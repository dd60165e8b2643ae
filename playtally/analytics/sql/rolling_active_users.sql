WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM player_days
)
SELECT c.day,
    count(DISTINCT player_id) FILTER (p.day = c.day) AS dau,
    count(DISTINCT player_id) FILTER (p.day > c.day - 7) AS active_7d,
    count(DISTINCT player_id) AS active_30d,
    dau / nullif(active_30d, 0) AS stickiness
FROM calendar c LEFT JOIN player_days p ON p.day BETWEEN c.day - 29 AND c.day
GROUP BY c.day
