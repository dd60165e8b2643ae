WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), first_days AS (
    SELECT player_id, min(session_start_utc)::DATE AS first_day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
    GROUP BY player_id
), player_sales AS (
    SELECT DISTINCT * FROM purchases
    WHERE player_id IS NOT NULL AND purchase_time_utc IS NOT NULL AND price_eur IS NOT NULL
), grid AS (
    SELECT date_trunc('week', first_day)::DATE AS cohort_week, count(*) AS cohort_size,
        unnest(generate_series(0, (SELECT max(day) FROM player_days) - max(first_day))) AS age_days
    FROM first_days
    GROUP BY cohort_week
), aged AS (
    SELECT date_trunc('week', first_day)::DATE AS cohort_week, player_id, price_eur,
        greatest(purchase_time_utc::DATE - first_day, 0) AS age
    FROM player_sales JOIN first_days USING (player_id)
)
SELECT g.cohort_week, age_days::INTEGER AS age_days, cohort_size,
    count(DISTINCT player_id) FILTER (price_eur > 0) AS payers,
    coalesce(sum(price_eur), 0) / 100 AS revenue_eur,
    revenue_eur / cohort_size AS ltv_eur
FROM grid g LEFT JOIN aged a ON a.cohort_week = g.cohort_week AND a.age <= g.age_days
GROUP BY 1, 2, 3
