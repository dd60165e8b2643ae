WITH reached AS (
    SELECT player_id, level,
        min(epoch(event_time_utc - created_at_utc)) / 3600 AS hours,
        max(level) OVER (PARTITION BY player_id) AS top_level
    FROM game_events JOIN players USING (player_id)
    WHERE level IS NOT NULL AND event_time_utc IS NOT NULL
    GROUP BY player_id, level
)
SELECT level, count(*) AS players, count(*) FILTER (level = top_level) AS stopped_here, median(hours) AS median_hours
FROM reached
GROUP BY level
