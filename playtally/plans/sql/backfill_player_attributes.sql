WITH facts AS (
    SELECT 'sessions' AS table_name, session_id AS row_id, player_id, country_code, platform FROM sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
    UNION
    SELECT 'purchases', purchase_id, player_id, country_code, platform FROM purchases
)
SELECT table_name, row_id, player_id,
    coalesce(f.country_code, p.country_code) AS country_code,
    coalesce(f.platform, p.platform) AS platform,
    f.country_code IS NULL AS filled_country,
    f.platform IS NULL AS filled_platform
FROM facts f JOIN players p USING (player_id)
WHERE filled_country OR filled_platform
