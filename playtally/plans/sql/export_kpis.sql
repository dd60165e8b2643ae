WITH enrolments AS (
    SELECT DISTINCT experiment_name, variant, player_id FROM experiment_assignments
), first_days AS (
    SELECT player_id, min(session_start_utc)::DATE AS first_day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
    GROUP BY player_id
), session_days AS (
    SELECT DISTINCT session_id, player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), retention AS (
    SELECT experiment_name, variant, strftime(first_day, '%Y-%m-%d') AS cohort_first_day,
        count(*) AS cohort_size,
        count(*) FILTER (day = first_day + 1) AS day1_active,
        count(*) FILTER (day = first_day + 7) AS day7_active,
        count(*) FILTER (day = first_day + 30) AS day30_active,
        day1_active / cohort_size AS d1_retention,
        day7_active / cohort_size AS d7_retention,
        day30_active / cohort_size AS d30_retention
    FROM enrolments JOIN first_days USING (player_id) JOIN session_days USING (player_id)
    GROUP BY experiment_name, variant, first_day
), sales AS (
    SELECT DISTINCT * FROM purchases
    WHERE purchase_time_utc IS NOT NULL AND price_eur IS NOT NULL
)
SELECT 'AB_retention' AS dataset, experiment_name, variant, cohort_first_day AS period, metric, value
FROM (UNPIVOT retention ON COLUMNS('_(size|active|retention)$') INTO NAME metric VALUE value)
UNION ALL
SELECT 'DAU_daily', '', '', strftime(day, '%Y-%m-%d'), 'dau', count(DISTINCT player_id) FROM session_days GROUP BY 4
UNION ALL
SELECT 'WAU_weekly', '', '', strftime(day, '%Y-%W'), 'wau', count(DISTINCT player_id) FROM session_days GROUP BY 4
UNION ALL
SELECT 'MAU_monthly', '', '', strftime(day, '%Y-%m'), 'mau', count(DISTINCT player_id) FROM session_days GROUP BY 4
UNION ALL
SELECT 'Revenue_daily', '', '', strftime(purchase_time_utc, '%Y-%m-%d'), 'revenue_eur', sum(price_eur) / 100
FROM sales
GROUP BY 4
