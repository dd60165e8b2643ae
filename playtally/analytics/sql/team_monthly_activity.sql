WITH current_sessions AS (
    SELECT * FROM sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
        AND player_id IS NOT NULL AND session_start_utc IS NOT NULL
), player_sales AS (
    SELECT DISTINCT * FROM purchases
    WHERE player_id IS NOT NULL AND purchase_time_utc IS NOT NULL AND price_eur IS NOT NULL
), facts AS (
    SELECT true AS played, session_id AS id, player_id, session_start_utc AS moment, 0 AS price_eur
    FROM current_sessions
    UNION ALL
    SELECT false, purchase_id, player_id, purchase_time_utc, price_eur FROM player_sales
), credited AS (
    SELECT f.*, team_id
    FROM facts f JOIN team_memberships m
        ON m.player_id = f.player_id AND joined_at_utc <= moment AND (left_at_utc IS NULL OR moment < left_at_utc)
    QUALIFY row_number() OVER (PARTITION BY played, id ORDER BY joined_at_utc DESC, membership_id DESC) = 1
)
SELECT team_id, strftime(moment, '%Y-%m') AS month,
    count(*) FILTER (played) AS session_count,
    count(DISTINCT player_id) FILTER (played) AS active_players,
    sum(price_eur) / 100 AS revenue_eur
FROM credited
GROUP BY ALL
