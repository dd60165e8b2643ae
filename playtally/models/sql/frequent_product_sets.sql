WITH RECURSIVE owned AS (
    SELECT DISTINCT player_id, product_id FROM purchases
    WHERE player_id IS NOT NULL AND product_id IS NOT NULL AND price_eur > 0
), singles AS (
    SELECT product_id, list(player_id) AS owners, (SELECT count(DISTINCT player_id) FROM owned) AS baskets
    FROM owned
    GROUP BY product_id
), sets AS (
    SELECT [product_id] AS items, owners, baskets FROM singles WHERE len(owners) >= greatest(baskets / 50, 3)
    UNION ALL
    SELECT list_append(items, product_id), list_intersect(s.owners, p.owners) AS shared, s.baskets
    FROM sets s JOIN singles p ON product_id > items[-1]
    WHERE len(shared) >= greatest(s.baskets / 50, 3)
)
SELECT array_to_string(items, '|') AS products, len(items)::INTEGER AS set_size,
    len(owners) AS buyers, len(owners) / baskets AS support
FROM sets
