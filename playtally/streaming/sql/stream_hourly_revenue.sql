WITH sales AS (
    SELECT DISTINCT * FROM purchases
    WHERE purchase_time_utc IS NOT NULL AND price_eur IS NOT NULL
)
SELECT date_trunc('hour', purchase_time_utc) AS hour_start, platform,
    count(*) FILTER (NOT late) AS purchase_count,
    coalesce(sum(price_eur) FILTER (NOT late), 0) / 100 AS revenue_eur,
    count(*) FILTER (late) AS late_count,
    coalesce(sum(price_eur) FILTER (late), 0) / 100 AS late_revenue_eur
FROM (SELECT *, received_at > purchase_time_utc + INTERVAL 24 HOUR AS late FROM sales)
GROUP BY ALL
