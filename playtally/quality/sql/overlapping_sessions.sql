WITH current_sessions AS (
    SELECT * FROM sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
        AND player_id IS NOT NULL AND session_start_utc IS NOT NULL
), ordered AS (
    SELECT *, max(session_end_utc) OVER (
        PARTITION BY player_id ORDER BY session_start_utc, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_until
    FROM current_sessions
    WHERE session_end_utc > session_start_utc
)
SELECT session_id, player_id, covered_until,
    (epoch_us(least(session_end_utc, covered_until)) - epoch_us(session_start_utc)) // 1000000 AS overlap_sec
FROM ordered
WHERE session_start_utc < covered_until
