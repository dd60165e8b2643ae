WITH participants AS (
    SELECT experiment_name, player_id, min(lower(variant)) AS variant, min(assigned_at_utc) AS assigned_at
    FROM experiment_assignments
    GROUP BY experiment_name, player_id
    HAVING count(DISTINCT lower(variant)) = 1
), player_sales AS (
    SELECT DISTINCT * FROM purchases
    WHERE player_id IS NOT NULL AND purchase_time_utc IS NOT NULL AND price_eur IS NOT NULL
), revenues AS (
    SELECT experiment_name, variant, p.player_id, coalesce(sum(price_eur), 0) / 100 AS revenue
    FROM participants p LEFT JOIN player_sales s ON s.player_id = p.player_id AND purchase_time_utc >= assigned_at
    GROUP BY ALL
), arms AS (
    SELECT experiment_name, variant, count(*) AS players, count(*) FILTER (revenue > 0) AS payers,
        avg(revenue) AS mean_eur, stddev_samp(revenue) AS stddev_eur
    FROM revenues
    GROUP BY ALL
)
SELECT a.*, a.mean_eur - c.mean_eur AS lift_eur,
    (a.mean_eur - c.mean_eur)
        / nullif(sqrt(a.stddev_eur ** 2 / a.players + c.stddev_eur ** 2 / c.players), 0) AS t_score
FROM arms a LEFT JOIN arms c
    ON c.experiment_name = a.experiment_name AND c.variant = 'control' AND a.variant <> 'control'
