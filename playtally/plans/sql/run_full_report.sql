WITH loaded_sessions AS (
    SELECT * FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
        AND player_id IN (SELECT player_id FROM players)
), loaded_purchases AS (
    SELECT DISTINCT * FROM purchases
    WHERE purchase_id IS NOT NULL AND player_id IS NOT NULL AND purchase_time_utc IS NOT NULL
        AND product_id IS NOT NULL AND product_type IS NOT NULL AND currency_code IS NOT NULL
        AND price_local IS NOT NULL AND price_eur IS NOT NULL AND quantity IS NOT NULL
        AND player_id IN (SELECT player_id FROM players)
        AND (session_id IS NULL OR session_id IN (SELECT session_id FROM loaded_sessions))
), facts AS (
    SELECT session_start_utc::DATE AS day, player_id, 0 AS price_eur FROM loaded_sessions
    UNION ALL
    SELECT purchase_time_utc::DATE, NULL, price_eur FROM loaded_purchases
)
SELECT strftime(day, '%Y-%m') AS month, strftime(day, '%b') AS month_name,
    count(DISTINCT player_id) AS mau, max(dau) AS peak_dau, sum(price_eur) / 100 AS revenue_eur
FROM (SELECT *, count(DISTINCT player_id) OVER (PARTITION BY day) AS dau FROM facts)
GROUP BY ALL
