WITH stored(table_name, rows_in) AS (
    SELECT 'players', count(*) FROM players
    UNION ALL SELECT 'teams', count(*) FROM teams
    UNION ALL SELECT 'team_memberships', count(*) FROM team_memberships
    UNION ALL SELECT 'sessions', count(*) FROM sessions
    UNION ALL SELECT 'game_events', count(*) FROM game_events
    UNION ALL SELECT 'purchases', count(*) FROM purchases
    UNION ALL SELECT 'experiment_assignments', count(*) FROM experiment_assignments
)
SELECT table_name, rows_in, rows_in AS rows_out, 0::BIGINT AS rows_changed
FROM stored
