SELECT player_id, coalesce(sum(price_eur), 0) / 100 AS total_spend_eur
FROM players LEFT JOIN (SELECT DISTINCT * FROM purchases) USING (player_id)
GROUP BY player_id
