WITH checked AS (
    SELECT purchase_id,
        unnest(CASE WHEN sku IS NULL THEN ['unknown_product'] ELSE [
            CASE WHEN price_eur IS DISTINCT FROM list_cents THEN 'price' END,
            CASE WHEN p.product_type IS DISTINCT FROM c.product_type THEN 'type' END,
            CASE WHEN grants_soft_amount IS DISTINCT FROM soft_grant
                OR grants_hard_amount IS DISTINCT FROM hard_grant THEN 'grants' END
        ] END) AS problem,
        product_id, price_eur, list_cents
    FROM (SELECT DISTINCT * FROM purchases) p
    LEFT JOIN (SELECT *, round_even(list_price_eur * 100, 0)::BIGINT AS list_cents FROM product_catalog) c
        ON product_id = 'prod_' || sku
)
SELECT * FROM checked WHERE problem IS NOT NULL
