WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), starts AS (
    SELECT a.* FROM player_days a ANTI JOIN player_days b ON a.player_id = b.player_id AND b.day = a.day - 1
), ends AS (
    SELECT a.* FROM player_days a ANTI JOIN player_days b ON a.player_id = b.player_id AND b.day = a.day + 1
), streaks AS (
    SELECT s.player_id, s.day AS first_day, min(e.day) AS last_day, min(e.day) - s.day + 1 AS days
    FROM starts s JOIN ends e ON s.player_id = e.player_id AND e.day >= s.day
    GROUP BY s.player_id, s.day
)
SELECT player_id,
    count(*) AS streak_count,
    max(days) AS longest_days,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    coalesce(max(days) FILTER (last_day = (SELECT max(day) FROM player_days)), 0) AS current_days
FROM streaks
GROUP BY player_id
