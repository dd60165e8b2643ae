WITH accepted AS (
    SELECT DISTINCT *,
        local_start - to_hours(try_cast(time_zone[4:] AS INTEGER)) AS began,
        if(duration_sec < 60, 60, duration_sec) AS seconds
    FROM session_reports
    WHERE player_id IS NOT NULL AND local_start IS NOT NULL
        AND regexp_full_match(time_zone, 'UTC[+-](0?[0-9]|1[0-4])')
)
SELECT session_id, player_id, began AS session_start_utc, began + to_seconds(seconds) AS session_end_utc,
    seconds AS duration_sec, client_version, build_number, country_code, platform, entry_point,
    floor((local_start::DATE - DATE '2025-01-01') / 60)::BIGINT + 1 AS season_id
FROM accepted LEFT JOIN players USING (player_id)
