WITH facts AS (
    SELECT 'game_events' AS table_name, event_id AS row_id, player_id, event_time_utc AS moment, received_at
    FROM game_events
    UNION
    SELECT 'purchases', purchase_id, player_id, purchase_time_utc, received_at FROM purchases
)
SELECT table_name, moment::DATE AS utc_date, count(*) AS row_count, count(DISTINCT player_id) AS players,
    count(DISTINCT date_trunc('month', received_at)) AS batches
FROM facts
WHERE player_id IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
