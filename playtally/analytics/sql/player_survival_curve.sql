WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), lives AS (
    SELECT acquisition_channel, player_id,
        (max(day) - min(day))::INTEGER AS lifetime,
        max(day) + 30 <= (SELECT max(day) FROM player_days) AS gone
    FROM players JOIN player_days USING (player_id)
    GROUP BY acquisition_channel, player_id
), steps AS (
    SELECT s.acquisition_channel, s.lifetime AS lifetime_days,
        count(*) AS at_risk,
        count(*) FILTER (l.lifetime = s.lifetime AND gone) AS churned,
        count(*) FILTER (l.lifetime = s.lifetime AND NOT gone) AS censored
    FROM (SELECT DISTINCT acquisition_channel, lifetime FROM lives) s
    JOIN lives l ON l.acquisition_channel IS NOT DISTINCT FROM s.acquisition_channel AND l.lifetime >= s.lifetime
    GROUP BY ALL
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY acquisition_channel ORDER BY lifetime_days) AS survival
FROM steps
