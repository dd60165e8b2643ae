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
SELECT day, split,
    if(split LIKE 'country%', coalesce(upper(trim(country_code, ' ')), 'UNKNOWN'), 'ALL') AS country_code,
    if(split LIKE '%platform', coalesce(platform, 'UNKNOWN'), 'ALL') AS platform,
    count(DISTINCT player_id) FILTER (played) AS dau,
    count(DISTINCT player_id) FILTER (price_eur > 0) AS payers,
    sum(price_eur) / 100 AS revenue_eur
FROM (SELECT *, unnest(['total', 'country', 'platform', 'country_platform']) AS split FROM facts)
LEFT JOIN players USING (player_id)
GROUP BY 1, 2, 3, 4
