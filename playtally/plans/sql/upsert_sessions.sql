SELECT * FROM sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
