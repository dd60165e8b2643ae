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
), periods AS (
    SELECT 'DAU', day, strftime(day, '%Y-%m-%d'), count(DISTINCT player_id) FROM session_days GROUP BY day
    UNION ALL
    SELECT 'WAU', min(day), strftime(day, '%Y-%W'), count(DISTINCT player_id) FROM session_days GROUP BY 3
    UNION ALL
    SELECT 'MAU', min(day), strftime(day, '%b'), count(DISTINCT player_id) FROM session_days GROUP BY year(day), 3
    UNION ALL
    SELECT 'Revenue per day (EUR)', min(purchase_time_utc), strftime(purchase_time_utc, '%Y-%m-%d'),
        sum(price_eur) / 100
    FROM sales
    GROUP BY 3
)
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY begins)::INTEGER AS position, category, value
FROM periods AS p(chart, begins, category, value)
UNION ALL
SELECT 'Avg D1 retention by variant', place, wanted,
    (SELECT avg(d1_retention) FROM retention WHERE lower(variant) = lower(wanted))
FROM (VALUES (1, 'control'), (2, 'A'), (3, 'B')) bars(place, wanted)
