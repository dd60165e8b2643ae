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
)
SELECT *, if(membership_id IN (SELECT membership_id FROM team_memberships), 'updated', 'inserted') AS merge_action
FROM changes
UNION ALL
SELECT *, 'kept' FROM team_memberships ANTI JOIN changes USING (membership_id)
