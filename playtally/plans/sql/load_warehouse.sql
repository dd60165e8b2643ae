WITH complete_players AS (
    SELECT *, row_number() OVER (PARTITION BY player_id) AS version
    FROM players
    WHERE player_id IS NOT NULL AND created_at_utc IS NOT NULL AND country_code IS NOT NULL
        AND platform IS NOT NULL
), linked_players AS (
    SELECT * FROM complete_players
    WHERE version = 1
), complete_teams AS (
    SELECT *, row_number() OVER (PARTITION BY team_id) AS version
    FROM teams
    WHERE team_id IS NOT NULL AND created_at_utc IS NOT NULL AND tier_level IS NOT NULL
        AND max_members IS NOT NULL
), linked_teams AS (
    SELECT * FROM complete_teams
    WHERE version = 1
), complete_team_memberships AS (
    SELECT *, row_number() OVER (PARTITION BY membership_id) AS version
    FROM team_memberships
    WHERE membership_id IS NOT NULL AND player_id IS NOT NULL AND team_id IS NOT NULL
        AND joined_at_utc IS NOT NULL AND is_leader IS NOT NULL
), linked_team_memberships AS (
    SELECT * FROM complete_team_memberships
    WHERE version = 1
        AND player_id IN (SELECT player_id FROM linked_players)
        AND team_id IN (SELECT team_id FROM linked_teams)
), complete_sessions AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) AS version
    FROM sessions
    WHERE session_id IS NOT NULL AND player_id IS NOT NULL AND session_start_utc IS NOT NULL
), linked_sessions AS (
    SELECT * FROM complete_sessions
    WHERE version = 1
        AND player_id IN (SELECT player_id FROM linked_players)
), complete_game_events AS (
    SELECT *, row_number() OVER (PARTITION BY event_id) AS version
    FROM game_events
    WHERE event_id IS NOT NULL AND player_id IS NOT NULL AND event_time_utc IS NOT NULL
        AND event_type IS NOT NULL
), linked_game_events AS (
    SELECT * FROM complete_game_events
    WHERE version = 1
        AND player_id IN (SELECT player_id FROM linked_players)
        AND (session_id IS NULL OR session_id IN (SELECT session_id FROM linked_sessions))
), complete_purchases AS (
    SELECT *, row_number() OVER (PARTITION BY purchase_id) AS version
    FROM purchases
    WHERE purchase_id IS NOT NULL AND player_id IS NOT NULL AND purchase_time_utc IS NOT NULL
        AND product_id IS NOT NULL AND product_type IS NOT NULL AND currency_code IS NOT NULL
        AND price_local IS NOT NULL AND price_eur IS NOT NULL AND quantity IS NOT NULL
), linked_purchases AS (
    SELECT * FROM complete_purchases
    WHERE version = 1
        AND player_id IN (SELECT player_id FROM linked_players)
        AND (session_id IS NULL OR session_id IN (SELECT session_id FROM linked_sessions))
), complete_experiment_assignments AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_name, player_id ORDER BY assigned_at_utc, variant) AS version
    FROM experiment_assignments
    WHERE experiment_name IS NOT NULL AND player_id IS NOT NULL AND variant IS NOT NULL
        AND assigned_at_utc IS NOT NULL
), linked_experiment_assignments AS (
    SELECT * FROM complete_experiment_assignments
    WHERE version = 1
        AND player_id IN (SELECT player_id FROM linked_players)
), stages AS (
    SELECT 'players', (SELECT count(*) FROM players), count(*), count(*) FILTER (version = 1),
        (SELECT count(*) FROM linked_players), 0
    FROM complete_players
    UNION ALL
    SELECT 'teams', (SELECT count(*) FROM teams), count(*), count(*) FILTER (version = 1),
        (SELECT count(*) FROM linked_teams), 0
    FROM complete_teams
    UNION ALL
    SELECT 'team_memberships', (SELECT count(*) FROM team_memberships), count(*), count(*) FILTER (version = 1),
        (SELECT count(*) FROM linked_team_memberships),
        (SELECT count(*) - count(DISTINCT team_id) FROM linked_team_memberships WHERE is_leader = 1)
    FROM complete_team_memberships
    UNION ALL
    SELECT 'sessions', (SELECT count(*) FROM sessions), count(*), count(*) FILTER (version = 1),
        (SELECT count(*) FROM linked_sessions), 0
    FROM complete_sessions
    UNION ALL
    SELECT 'game_events', (SELECT count(*) FROM game_events), count(*), count(*) FILTER (version = 1),
        (SELECT count(*) FROM linked_game_events), 0
    FROM complete_game_events
    UNION ALL
    SELECT 'purchases', (SELECT count(*) FROM purchases), count(*), count(*) FILTER (version = 1),
        (SELECT count(*) FROM linked_purchases), 0
    FROM complete_purchases
    UNION ALL
    SELECT 'experiment_assignments', (SELECT count(*) FROM experiment_assignments), count(*),
        count(*) FILTER (version = 1),
        (SELECT count(*) FROM linked_experiment_assignments), 0
    FROM complete_experiment_assignments
)
SELECT table_name, rows_in,
    rows_in - complete AS missing_required,
    complete - keyed AS duplicate_key,
    keyed - linked AS orphan,
    extra_leader,
    linked - extra_leader AS loaded
FROM stages AS s(table_name, rows_in, complete, keyed, linked, extra_leader)
