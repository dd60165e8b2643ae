WITH sales AS (
    SELECT DISTINCT * FROM purchases
    WHERE purchase_time_utc IS NOT NULL AND price_eur IS NOT NULL
), earnings AS (
    SELECT strftime(purchase_time_utc, '%Y-%m') AS month,
        coalesce(upper(trim(country_code, ' ')), 'UNKNOWN') AS country_code,
        product_id, sum(price_eur) AS cents, count(*) AS purchase_count, count(DISTINCT player_id) AS buyers
    FROM sales
    WHERE product_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT month, country_code,
    row_number() OVER (PARTITION BY month, country_code ORDER BY cents DESC, product_id)::INTEGER AS place,
    product_id, cents / 100 AS revenue_eur, purchase_count, buyers
FROM earnings
QUALIFY place <= 5
