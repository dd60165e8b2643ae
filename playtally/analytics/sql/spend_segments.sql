WITH spend AS (
    SELECT player_id, coalesce(sum(price_eur), 0) AS cents
    FROM players LEFT JOIN (SELECT DISTINCT * FROM purchases) USING (player_id)
    GROUP BY player_id
), ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(cents) OVER ranking AS running, count(*) OVER () AS population
    FROM spend
    WINDOW ranking AS (ORDER BY cents DESC, player_id)
)
SELECT player_id, cents / 100 AS total_spend_eur,
    CASE WHEN cents > 0 THEN place END AS spend_rank,
    CASE WHEN cents <= 0 THEN 'nonpayer'
        WHEN place <= ceil(population / 500) THEN 'whale'
        WHEN place <= ceil(population / 50) THEN 'dolphin'
        ELSE 'minnow' END AS segment,
    CASE WHEN cents > 0 THEN running / (SELECT sum(cents) FROM spend WHERE cents > 0) END AS cumulative_share
FROM ranked
