WITH unmatched AS (
    SELECT 'team_memberships', 'player_id', membership_id::VARCHAR, player_id
    FROM team_memberships ANTI JOIN players USING (player_id)
    UNION ALL
    SELECT 'sessions', 'player_id', session_id::VARCHAR, player_id
    FROM sessions ANTI JOIN players USING (player_id)
    UNION ALL
    SELECT 'game_events', 'player_id', event_id::VARCHAR, player_id
    FROM game_events ANTI JOIN players USING (player_id)
    UNION ALL
    SELECT 'purchases', 'player_id', purchase_id::VARCHAR, player_id
    FROM purchases ANTI JOIN players USING (player_id)
    UNION ALL
    SELECT 'experiment_assignments', 'player_id', experiment_name || '|' || player_id, player_id
    FROM experiment_assignments ANTI JOIN players USING (player_id)
    UNION ALL
    SELECT 'team_memberships', 'team_id', membership_id::VARCHAR, team_id
    FROM team_memberships ANTI JOIN teams USING (team_id)
    UNION ALL
    SELECT 'game_events', 'session_id', event_id::VARCHAR, session_id
    FROM game_events ANTI JOIN sessions USING (session_id)
    UNION ALL
    SELECT 'purchases', 'session_id', purchase_id::VARCHAR, session_id
    FROM purchases ANTI JOIN sessions USING (session_id)
)
SELECT *, count(*) AS row_count
FROM unmatched AS u(table_name, column_name, row_key, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
