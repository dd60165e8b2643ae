WITH documents AS (
    SELECT line_id, if(json_type(try_cast(line_text AS JSON)) = 'OBJECT', line_text, NULL) AS doc,
        '^-?\d+$' AS whole, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d)Z?$' AS utc_time
    FROM landing_lines
    WHERE feed = 'purchases'
), typed AS (
    SELECT line_id, doc,
        try_cast(regexp_extract((doc -> 'purchase_id')::VARCHAR, whole) AS BIGINT) AS purchase_id,
        try_cast(regexp_extract((doc -> 'player_id')::VARCHAR, whole) AS BIGINT) AS player_id,
        try_cast(regexp_extract((doc -> 'session_id')::VARCHAR, whole) AS BIGINT) AS session_id,
        try_cast(regexp_extract(doc ->> 'purchase_time_utc', utc_time, 1) AS TIMESTAMP) AS purchase_time_utc,
        if(json_type(doc, 'product_id') = 'VARCHAR', doc ->> 'product_id', NULL) AS product_id,
        if(json_type(doc, 'product_type') = 'VARCHAR', doc ->> 'product_type', NULL) AS product_type,
        if(json_type(doc, 'currency_code') = 'VARCHAR', doc ->> 'currency_code', NULL) AS currency_code,
        try_cast(regexp_extract((doc -> 'price_local')::VARCHAR, whole) AS BIGINT) AS price_local,
        try_cast(regexp_extract((doc -> 'price_eur')::VARCHAR, whole) AS BIGINT) AS price_eur,
        try_cast(regexp_extract(if(NOT json_exists(doc, 'quantity'), '1', (doc -> 'quantity')::VARCHAR), whole) AS BIGINT) AS quantity,
        try_cast(regexp_extract((doc -> 'grants_soft_amount')::VARCHAR, whole) AS BIGINT) AS grants_soft_amount,
        try_cast(regexp_extract((doc -> 'grants_hard_amount')::VARCHAR, whole) AS BIGINT) AS grants_hard_amount,
        if(json_type(doc, 'platform') = 'VARCHAR', doc ->> 'platform', NULL) AS platform,
        if(json_type(doc, 'country_code') = 'VARCHAR', doc ->> 'country_code', NULL) AS country_code
    FROM documents
)
SELECT line_id,
    CASE WHEN doc IS NULL THEN 'malformed'
        WHEN purchase_id IS NOT NULL AND player_id IS NOT NULL AND purchase_time_utc IS NOT NULL
            AND product_id IS NOT NULL AND product_type IS NOT NULL AND currency_code IS NOT NULL
            AND price_local IS NOT NULL AND price_eur IS NOT NULL AND quantity IS NOT NULL THEN 'ok'
        ELSE 'missing_required' END AS status,
    * EXCLUDE (line_id, doc)
FROM typed
