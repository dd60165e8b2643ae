WITH counts AS (
    SELECT 'experiment_assignments', count(*) FROM experiment_assignments
    UNION ALL SELECT 'game_events', count(*) FROM game_events
    UNION ALL SELECT 'landing_lines', count(*) FROM landing_lines
    UNION ALL SELECT 'match_reports', count(*) FROM match_reports
    UNION ALL SELECT 'players', count(*) FROM players
    UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
    UNION ALL SELECT 'purchases', count(*) FROM purchases
    UNION ALL SELECT 'session_reports', count(*) FROM session_reports
    UNION ALL SELECT 'sessions', count(*) FROM sessions
    UNION ALL SELECT 'store_receipts', count(*) FROM store_receipts
    UNION ALL SELECT 'team_memberships', count(*) FROM team_memberships
    UNION ALL SELECT 'teams', count(*) FROM teams
)
SELECT * FROM counts AS c(table_name, row_count) ORDER BY table_name
