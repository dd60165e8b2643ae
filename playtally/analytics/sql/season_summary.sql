WITH current_sessions AS (
    SELECT * FROM sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
        AND player_id IS NOT NULL AND session_start_utc IS NOT NULL
), seasonal AS (
    SELECT s.*,
        EXISTS (FROM current_sessions o WHERE o.player_id = s.player_id
            AND o.season_id = s.season_id - 1) AS played_before,
        (SELECT sum(price_eur) FROM (SELECT DISTINCT * FROM purchases) p WHERE p.session_id = s.session_id) AS cents
    FROM current_sessions s
    WHERE season_id IS NOT NULL
)
SELECT season_id,
    count(*) AS session_count,
    count(DISTINCT player_id) AS players,
    count(DISTINCT player_id) FILTER (played_before) AS carried_over,
    coalesce(sum(duration_sec) FILTER (duration_sec > 0), 0) / 3600 AS play_hours,
    median(duration_sec) FILTER (duration_sec > 0) AS median_sec,
    coalesce(sum(cents), 0) / 100 AS revenue_eur
FROM seasonal
GROUP BY season_id
