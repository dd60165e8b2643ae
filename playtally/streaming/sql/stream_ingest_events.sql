WITH documents AS (
    SELECT line_id, if(json_type(try_cast(line_text AS JSON)) = 'OBJECT', line_text, NULL) AS doc,
        '^-?\d+$' AS whole, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d)Z?$' AS utc_time
    FROM landing_lines
    WHERE feed = 'game_events'
), typed AS (
    SELECT line_id, doc,
        try_cast(regexp_extract((doc -> 'event_id')::VARCHAR, whole) AS BIGINT) AS event_id,
        try_cast(regexp_extract((doc -> 'player_id')::VARCHAR, whole) AS BIGINT) AS player_id,
        try_cast(regexp_extract((doc -> 'session_id')::VARCHAR, whole) AS BIGINT) AS session_id,
        try_cast(regexp_extract(doc ->> 'event_time_utc', utc_time, 1) AS TIMESTAMP) AS event_time_utc,
        if(json_type(doc, 'event_type') = 'VARCHAR', doc ->> 'event_type', NULL) AS event_type,
        if(json_type(doc, 'game_mode') = 'VARCHAR', doc ->> 'game_mode', NULL) AS game_mode,
        if(json_type(doc, 'match_outcome') = 'VARCHAR', doc ->> 'match_outcome', NULL) AS match_outcome,
        try_cast(regexp_extract((doc -> 'level')::VARCHAR, whole) AS BIGINT) AS level,
        try_cast(regexp_extract((doc -> 'match_id')::VARCHAR, whole) AS BIGINT) AS match_id,
        try_cast(regexp_extract((doc -> 'soft_delta')::VARCHAR, whole) AS BIGINT) AS soft_delta,
        try_cast(regexp_extract((doc -> 'soft_currency_purchased')::VARCHAR, whole) AS BIGINT) AS soft_currency_purchased,
        try_cast(regexp_extract((doc -> 'hard_delta')::VARCHAR, whole) AS BIGINT) AS hard_delta,
        if(json_type(doc, 'metadata_json') = 'VARCHAR', doc ->> 'metadata_json', NULL) AS metadata_json
    FROM documents
)
SELECT * EXCLUDE (line_id, doc) FROM typed
WHERE event_id IS NOT NULL AND player_id IS NOT NULL AND event_time_utc IS NOT NULL AND event_type IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY event_id)
