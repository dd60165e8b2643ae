WITH results AS (
    SELECT * FROM game_events
    WHERE lower(event_type) = 'match_end'
        AND player_id IS NOT NULL AND match_id IS NOT NULL AND game_mode IS NOT NULL AND event_time_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY event_time_utc, event_id) = 1
), records AS (
    SELECT floor((event_time_utc::DATE - DATE '2025-01-01') / 60)::BIGINT + 1 AS season_id, game_mode, player_id,
        count(*) FILTER (match_outcome = 'win') AS wins, count(*) AS matches
    FROM results
    GROUP BY ALL
)
SELECT season_id, game_mode,
    row_number() OVER (PARTITION BY season_id, game_mode ORDER BY wins DESC, matches, player_id)::INTEGER AS place,
    player_id, wins, matches
FROM records
WHERE wins > 0
QUALIFY place <= 100
