WITH active AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), sales AS (
    SELECT DISTINCT purchase_id, player_id, purchase_time_utc::DATE AS day, price_eur
    FROM purchases
    WHERE purchase_time_utc IS NOT NULL AND price_eur IS NOT NULL
), facts AS (
    FROM (SELECT player_id, day, price_eur FROM sales UNION ALL SELECT player_id, day, 0 FROM active)
    LEFT JOIN players USING (player_id)
    WHERE player_id IS NOT NULL
), points(chart, series, day, price_eur) AS (
    SELECT 'Revenue per month', 'ALL', day, price_eur FROM sales
    UNION ALL SELECT 'Revenue by country', coalesce(upper(trim(country_code, ' ')), 'UNKNOWN'), day, price_eur FROM facts
    UNION ALL SELECT 'Revenue by platform', coalesce(platform, 'UNKNOWN'), day, price_eur FROM facts
), months AS (
    SELECT chart, series, strftime(day, '%Y-%m') AS category, sum(price_eur) / 100 AS value FROM points GROUP BY ALL
), starts AS (
    SELECT player_id, min(day) AS first_day, date_trunc('week', min(day))::DATE AS cohort FROM active GROUP BY player_id
), ages AS (
    SELECT cohort, unnest(generate_series(0, (SELECT max(day) FROM active) - max(first_day)))::INTEGER AS age
    FROM starts
    GROUP BY cohort
)
SELECT chart, series, row_number() OVER (PARTITION BY chart, series ORDER BY category)::INTEGER AS position,
    category, value
FROM months
UNION ALL
SELECT 'LTV', cohort::VARCHAR, age + 1, age::VARCHAR,
    coalesce(sum(price_eur) FILTER (day <= first_day + age), 0) / 100 / count(DISTINCT player_id)
FROM ages JOIN starts USING (cohort) LEFT JOIN sales USING (player_id)
GROUP BY cohort, age
