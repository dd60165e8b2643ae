WITH latest_sessions AS (
    SELECT * FROM sessions WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL AND received_at < '2025-05-01'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
), latest_game_events AS (
    SELECT * FROM game_events WHERE player_id IS NOT NULL AND event_time_utc IS NOT NULL AND received_at < '2025-05-01'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) = 1
), latest_purchases AS (
    SELECT * FROM purchases WHERE player_id IS NOT NULL AND purchase_time_utc IS NOT NULL AND received_at < '2025-05-01'
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY received_at DESC) = 1
), first_assignments AS (
    SELECT * FROM experiment_assignments
    QUALIFY row_number() OVER (PARTITION BY experiment_name, player_id ORDER BY assigned_at_utc, variant) = 1
), stored(table_name, utc_date, player_id, cells) AS (
    SELECT 'players', NULL::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM players
    UNION ALL
    SELECT 'teams', NULL::DATE, NULL, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM teams
    UNION ALL
    SELECT 'team_memberships', NULL::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM team_memberships
    UNION ALL
    SELECT 'sessions', session_start_utc::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM latest_sessions
    UNION ALL
    SELECT 'game_events', event_time_utc::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM latest_game_events
    UNION ALL
    SELECT 'purchases', purchase_time_utc::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM latest_purchases
    UNION ALL
    SELECT 'experiment_assignments', NULL::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM first_assignments
)
SELECT table_name, utc_date, count(*) AS row_count, count(DISTINCT player_id) AS players,
    sum(len(cells) - list_count(cells))::BIGINT AS null_values
FROM stored
GROUP BY ALL
