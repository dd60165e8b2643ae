WITH sales AS (
    SELECT DISTINCT * FROM purchases
    WHERE purchase_time_utc IS NOT NULL AND price_eur IS NOT NULL
)
SELECT strftime(purchase_time_utc, '%Y-%m-%d') AS day, sum(price_eur) / 100 AS revenue_eur
FROM sales
GROUP BY day
ORDER BY day
