WITH player_days AS (
    SELECT DISTINCT player_id, session_start_utc::DATE AS day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), first_days AS (
    SELECT player_id, min(session_start_utc)::DATE AS first_day
    FROM sessions
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
    GROUP BY player_id
), participants AS (
    SELECT experiment_name, player_id, min(lower(variant)) AS variant, min(assigned_at_utc) AS assigned_at
    FROM experiment_assignments
    GROUP BY experiment_name, player_id
    HAVING count(DISTINCT lower(variant)) = 1
), trials AS (
    SELECT *, unnest([1, 7, 30]) AS horizon_days FROM participants JOIN first_days USING (player_id)
), arms AS (
    SELECT experiment_name, variant, horizon_days, count(*) AS players, count(p.day) AS retained,
        count(p.day) / count(*) AS rate
    FROM trials t LEFT JOIN player_days p ON p.player_id = t.player_id AND p.day = first_day + horizon_days
    WHERE first_day + horizon_days <= (SELECT max(day) FROM player_days)
    GROUP BY 1, 2, 3
)
SELECT a.*, a.rate - c.rate AS lift,
    (a.rate - c.rate) / nullif(sqrt(
        (a.retained + c.retained) / (a.players + c.players)
        * (1 - (a.retained + c.retained) / (a.players + c.players))
        * (1 / a.players + 1 / c.players)
    ), 0) AS z_score
FROM arms a LEFT JOIN arms c
    ON c.experiment_name = a.experiment_name AND c.horizon_days = a.horizon_days
    AND c.variant = 'control' AND a.variant <> 'control'
