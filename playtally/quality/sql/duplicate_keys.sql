WITH keyed AS (
    SELECT 'players', player_id::VARCHAR, to_json(t) FROM players t
    UNION ALL
    SELECT 'teams', team_id::VARCHAR, to_json(t) FROM teams t
    UNION ALL
    SELECT 'team_memberships', membership_id::VARCHAR, to_json(t) FROM team_memberships t
    UNION ALL
    SELECT 'sessions', session_id::VARCHAR, to_json(t) FROM sessions t
    UNION ALL
    SELECT 'game_events', event_id::VARCHAR, to_json(t) FROM game_events t
    UNION ALL
    SELECT 'purchases', purchase_id::VARCHAR, to_json(t) FROM purchases t
    UNION ALL
    SELECT 'experiment_assignments', experiment_name || '|' || player_id, to_json(t) FROM experiment_assignments t
)
SELECT table_name, row_key, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed AS k(table_name, row_key, content)
GROUP BY ALL
HAVING row_count > 1
