WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), player_sales AS (
    SELECT DISTINCT * FROM purchases
    WHERE player_id IS NOT NULL AND purchase_time_utc IS NOT NULL AND price_eur IS NOT NULL
), played AS (
    SELECT player_id, min(day) AS first_day, list(day) AS days FROM player_days GROUP BY player_id
), spent AS (
    SELECT player_id, bool_or(price_eur > 0) AS paid, sum(price_eur) AS cents FROM player_sales GROUP BY player_id
)
SELECT acquisition_channel, acquisition_campaign,
    count(*) AS installs,
    count(first_day) AS activated,
    count(*) FILTER (list_contains(days, first_day + 1)) AS day1_active,
    count(*) FILTER (list_contains(days, first_day + 7)) AS day7_active,
    count(*) FILTER (list_contains(days, first_day + 30)) AS day30_active,
    count(*) FILTER (paid) AS payers,
    coalesce(sum(cents), 0) / 100 AS revenue_eur,
    revenue_eur / installs AS revenue_per_install
FROM players LEFT JOIN played USING (player_id) LEFT JOIN spent USING (player_id)
GROUP BY 1, 2
