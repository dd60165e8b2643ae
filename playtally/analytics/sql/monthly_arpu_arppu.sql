WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), player_sales AS (
    SELECT DISTINCT * FROM purchases
    WHERE player_id IS NOT NULL AND purchase_time_utc IS NOT NULL AND price_eur IS NOT NULL
), facts AS (
    SELECT player_id, day, true AS played, 0 AS price_eur FROM player_days
    UNION ALL
    SELECT player_id, purchase_time_utc::DATE, false, price_eur FROM player_sales
)
SELECT strftime(day, '%Y-%m') AS month,
    count(DISTINCT player_id) FILTER (played) AS mau,
    count(DISTINCT player_id) FILTER (price_eur > 0) AS payers,
    sum(price_eur) / 100 AS revenue_eur,
    revenue_eur / nullif(mau, 0) AS arpu_eur,
    revenue_eur / nullif(payers, 0) AS arppu_eur
FROM facts
GROUP BY month
