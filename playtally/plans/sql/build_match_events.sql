WITH accepted AS (
    SELECT DISTINCT * FROM match_reports WHERE player_id IS NOT NULL AND started_at_utc IS NOT NULL
), levelled AS (
    SELECT m.*, 1 + (
        SELECT count(*) FROM accepted o WHERE o.player_id = m.player_id AND o.match_id < m.match_id AND o.leveled_up = 1
    ) AS level
    FROM accepted m
)
SELECT 2 * match_id - 1 AS event_id, player_id, session_id, started_at_utc AS event_time_utc,
    'match_start' AS event_type, game_mode, NULL AS match_outcome, level, match_id, 0 AS soft_delta,
    0::BIGINT AS soft_currency_purchased, 0::BIGINT AS hard_delta, '{"note": "match_started"}' AS metadata_json
FROM levelled
UNION ALL
SELECT 2 * match_id, player_id, session_id, ended_at_utc,
    'match_end', game_mode, outcome, level, match_id, soft_reward, 0, 0, '{"note": "match_ended"}'
FROM levelled
WHERE ended_at_utc IS NOT NULL
