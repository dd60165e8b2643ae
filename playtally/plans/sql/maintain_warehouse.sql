WITH documents AS (
    SELECT line_id, if(json_type(try_cast(line_text AS JSON)) = 'OBJECT', line_text, NULL) AS doc,
        '^-?\d+$' AS whole, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d)Z?$' AS utc_time
    FROM landing_lines
    WHERE feed = 'team_memberships'
), typed AS (
    SELECT line_id, doc,
        try_cast(regexp_extract((doc -> 'membership_id')::VARCHAR, whole) AS BIGINT) AS membership_id,
        try_cast(regexp_extract((doc -> 'player_id')::VARCHAR, whole) AS BIGINT) AS player_id,
        try_cast(regexp_extract((doc -> 'team_id')::VARCHAR, whole) AS BIGINT) AS team_id,
        try_cast(regexp_extract(doc ->> 'joined_at_utc', utc_time, 1) AS TIMESTAMP) AS joined_at_utc,
        try_cast(regexp_extract(doc ->> 'left_at_utc', utc_time, 1) AS TIMESTAMP) AS left_at_utc,
        try_cast(regexp_extract(if(NOT json_exists(doc, 'is_leader'), '0', (doc -> 'is_leader')::VARCHAR), whole) AS BIGINT) AS is_leader
    FROM documents
), changes AS (
    SELECT * EXCLUDE (line_id, doc) FROM typed
    WHERE membership_id IS NOT NULL AND player_id IS NOT NULL AND team_id IS NOT NULL
        AND joined_at_utc IS NOT NULL AND is_leader IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY membership_id)
), latest_sessions AS (
    SELECT * FROM sessions WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
), latest_game_events AS (
    SELECT * FROM game_events WHERE player_id IS NOT NULL AND event_time_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) = 1
), latest_purchases AS (
    SELECT * FROM purchases WHERE player_id IS NOT NULL AND purchase_time_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY received_at DESC) = 1
), first_assignments AS (
    SELECT * FROM experiment_assignments
    QUALIFY row_number() OVER (PARTITION BY experiment_name, player_id ORDER BY assigned_at_utc, variant) = 1
), merged AS (
    FROM changes UNION ALL FROM team_memberships ANTI JOIN changes USING (membership_id)
), bots AS (
    SELECT player_id FROM account_reviews WHERE verdict = 'bot'
), erased_sessions AS (
    SELECT session_id FROM latest_sessions SEMI JOIN bots USING (player_id)
), kept_players AS (
    SELECT * FROM players ANTI JOIN bots USING (player_id)
), kept_team_memberships AS (
    SELECT * FROM merged ANTI JOIN bots USING (player_id)
), kept_sessions AS (
    SELECT * FROM latest_sessions ANTI JOIN bots USING (player_id)
), kept_game_events AS (
    SELECT * REPLACE (if(session_id IN (FROM erased_sessions), NULL, session_id) AS session_id)
    FROM latest_game_events ANTI JOIN bots USING (player_id)
), kept_purchases AS (
    SELECT * REPLACE (if(session_id IN (FROM erased_sessions), NULL, session_id) AS session_id)
    FROM latest_purchases ANTI JOIN bots USING (player_id)
), kept_experiment_assignments AS (
    SELECT * FROM first_assignments ANTI JOIN bots USING (player_id)
), stored(table_name, utc_date, player_id, cells) AS (
    SELECT 'players', NULL::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM kept_players
    UNION ALL
    SELECT 'teams', NULL::DATE, NULL, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM teams
    UNION ALL
    SELECT 'team_memberships', NULL::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM kept_team_memberships
    UNION ALL
    SELECT 'sessions', session_start_utc::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM kept_sessions
    UNION ALL
    SELECT 'game_events', event_time_utc::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM kept_game_events
    UNION ALL
    SELECT 'purchases', purchase_time_utc::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM kept_purchases
    UNION ALL
    SELECT 'experiment_assignments', NULL::DATE, player_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM kept_experiment_assignments
)
SELECT table_name, utc_date, count(*) AS row_count, count(DISTINCT player_id) AS players,
    sum(len(cells) - list_count(cells))::BIGINT AS null_values
FROM stored
GROUP BY ALL
