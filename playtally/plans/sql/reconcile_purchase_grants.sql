WITH entries(player_id, currency, promised, delivered) AS (
    SELECT player_id, unnest(['soft', 'hard']),
        unnest([grants_soft_amount, grants_hard_amount]) * coalesce(quantity, 1), 0
    FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases)
    WHERE coalesce(price_eur, 0) >= 0
    UNION ALL
    SELECT player_id, unnest(['soft', 'hard']), 0, unnest([soft_currency_purchased, hard_delta])
    FROM (SELECT DISTINCT ON (event_id) * FROM game_events)
    WHERE lower(event_type) = 'pack_granted'
), totals AS (
    SELECT player_id, currency, coalesce(sum(promised), 0)::BIGINT AS promised,
        coalesce(sum(delivered), 0)::BIGINT AS delivered
    FROM entries
    WHERE player_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, promised - delivered AS owed FROM totals WHERE promised <> 0 OR delivered <> 0
