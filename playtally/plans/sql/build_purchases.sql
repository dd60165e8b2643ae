SELECT DISTINCT purchase_id, player_id, session_id, purchase_time_utc,
    'prod_' || sku AS product_id, product_type, 'EUR' AS currency_code,
    round_even(list_price_eur * 100, 0)::BIGINT AS price_local, price_local AS price_eur, 1::BIGINT AS quantity,
    soft_grant AS grants_soft_amount, hard_grant AS grants_hard_amount, platform, country_code
FROM store_receipts JOIN product_catalog USING (sku) LEFT JOIN players USING (player_id)
WHERE player_id IS NOT NULL AND purchase_time_utc IS NOT NULL
