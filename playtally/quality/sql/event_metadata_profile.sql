WITH parsed AS (
    SELECT DISTINCT event_id, event_type, metadata_json,
        CASE WHEN json_type(try_cast(metadata_json AS JSON)) = 'OBJECT' THEN metadata_json END AS document
    FROM game_events
), members AS (
    SELECT event_type, member.key AS json_key, last(member.type ORDER BY member.id) AS kind
    FROM parsed, json_each(document) AS member
    GROUP BY event_id, event_type, json_key
), entries AS (
    SELECT event_type, json_key,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_type
    FROM members
    UNION ALL
    SELECT event_type, '',
        CASE WHEN metadata_json IS NULL THEN 'missing' WHEN document IS NULL THEN 'invalid' ELSE 'empty' END
    FROM parsed
    WHERE document IS NULL OR len(json_keys(document)) = 0
)
SELECT event_type, json_key, value_type, count(*) AS event_count FROM entries GROUP BY ALL
