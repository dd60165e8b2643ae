WITH current_sessions AS (
    SELECT * FROM sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
        AND player_id IS NOT NULL AND session_start_utc IS NOT NULL
), spans AS (
    SELECT session_start_utc AS began, session_end_utc AS ended FROM current_sessions WHERE ended > began
), instants AS (
    SELECT began AS instant FROM spans
    UNION
    SELECT unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY)) FROM spans
), loads AS (
    SELECT instant, count(*) AS running FROM instants JOIN spans ON began <= instant AND instant < ended GROUP BY ALL
)
SELECT instant::DATE AS day, max(running) AS peak_sessions, first(instant ORDER BY running DESC, instant) AS peak_at
FROM loads
GROUP BY day
