WITH current_sessions AS (
    SELECT * FROM sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
        AND player_id IS NOT NULL AND session_start_utc IS NOT NULL
), placed AS (
    SELECT player_id, entry_point, session_start_utc + to_hours(try_cast(time_zone[4:] AS INTEGER)) AS local_start
    FROM current_sessions JOIN players USING (player_id)
    WHERE regexp_full_match(time_zone, 'UTC[+-](0?[0-9]|1[0-4])')
)
SELECT isodow(local_start)::INTEGER AS local_weekday, hour(local_start)::INTEGER AS local_hour, entry_point,
    count(*) AS session_count, count(DISTINCT player_id) AS players
FROM placed
GROUP BY ALL
