WITH latest AS (
    SELECT * FROM sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
), stays AS (
    SELECT DISTINCT * FROM team_memberships
), entries(player_id, at_utc, place, kind, source_id, detail) AS (
    SELECT player_id, created_at_utc, 1, 'created', player_id, acquisition_channel FROM (SELECT DISTINCT * FROM players)
    UNION ALL
    SELECT player_id, assigned_at_utc, 2, 'assigned', NULL, experiment_name || ':' || variant
    FROM (SELECT DISTINCT * FROM experiment_assignments)
    UNION ALL
    SELECT player_id, joined_at_utc, 3, 'team_join', membership_id, team_id::VARCHAR FROM stays
    UNION ALL
    SELECT player_id, session_start_utc, 4, 'session_start', session_id, entry_point FROM latest
    UNION ALL
    SELECT player_id, event_time_utc, 5, 'event', event_id, event_type FROM (SELECT DISTINCT * FROM game_events)
    UNION ALL
    SELECT player_id, purchase_time_utc, 6, 'purchase', purchase_id, product_id FROM (SELECT DISTINCT * FROM purchases)
    UNION ALL
    SELECT player_id, session_end_utc, 7, 'session_end', session_id, entry_point FROM latest
    UNION ALL
    SELECT player_id, left_at_utc, 8, 'team_leave', membership_id, team_id::VARCHAR FROM stays
)
SELECT player_id,
    row_number() OVER (PARTITION BY player_id ORDER BY at_utc, place, source_id NULLS FIRST, detail NULLS FIRST) AS position,
    at_utc, kind, source_id, detail
FROM entries
WHERE player_id IS NOT NULL AND at_utc IS NOT NULL
