WITH counts AS (
    SELECT 'players' AS table_name, count(*) - count(COLUMNS(*))
    FROM (SELECT player_id, created_at_utc, country_code, platform FROM players)
    UNION ALL BY NAME
    SELECT 'teams' AS table_name, count(*) - count(COLUMNS(*))
    FROM (SELECT team_id, created_at_utc, tier_level, max_members FROM teams)
    UNION ALL BY NAME
    SELECT 'team_memberships' AS table_name, count(*) - count(COLUMNS(*))
    FROM (SELECT membership_id, player_id, team_id, joined_at_utc, is_leader FROM team_memberships)
    UNION ALL BY NAME
    SELECT 'sessions' AS table_name, count(*) - count(COLUMNS(*))
    FROM (SELECT session_id, player_id, session_start_utc FROM sessions)
    UNION ALL BY NAME
    SELECT 'game_events' AS table_name, count(*) - count(COLUMNS(*))
    FROM (SELECT event_id, player_id, event_time_utc, event_type FROM game_events)
    UNION ALL BY NAME
    SELECT 'purchases' AS table_name, count(*) - count(COLUMNS(*))
    FROM (SELECT purchase_id, player_id, purchase_time_utc, product_id, product_type,
            currency_code, price_local, price_eur, quantity FROM purchases)
    UNION ALL BY NAME
    SELECT 'experiment_assignments' AS table_name, count(*) - count(COLUMNS(*))
    FROM (SELECT experiment_name, player_id, variant, assigned_at_utc FROM experiment_assignments)
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
