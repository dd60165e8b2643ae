WITH sales AS (
    SELECT DISTINCT * FROM purchases
    WHERE purchase_time_utc IS NOT NULL AND price_eur IS NOT NULL
), batches AS (
    SELECT strftime(received_at, '%Y-%m') AS batch_month FROM sessions
    UNION
    SELECT strftime(received_at, '%Y-%m') FROM purchases
), memberships AS (
    SELECT player_id, received_at, unnest(['dau', 'wau', 'mau']) AS metric,
        unnest([strftime(day, '%Y-%m-%d'), strftime(day, '%Y-%W'), strftime(day, '%Y-%m')]) AS period
    FROM (SELECT *, session_start_utc::DATE AS day FROM sessions)
    WHERE player_id IS NOT NULL AND day IS NOT NULL
), recomputed AS (
    SELECT batch_month, metric, period, count(DISTINCT player_id)::DOUBLE AS value
    FROM batches JOIN memberships ON strftime(received_at, '%Y-%m') <= batch_month
    GROUP BY ALL
    UNION ALL
    SELECT batch_month, 'revenue_eur', strftime(purchase_time_utc, '%Y-%m-%d'), sum(price_eur) / 100
    FROM batches JOIN sales ON strftime(received_at, '%Y-%m') <= batch_month
    GROUP BY ALL
)
SELECT *, lag(value) OVER history IS NOT NULL AS restated
FROM recomputed
WINDOW history AS (PARTITION BY metric, period ORDER BY batch_month)
QUALIFY value IS DISTINCT FROM lag(value) OVER history
