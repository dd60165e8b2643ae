WITH changes AS (
    SELECT event_time_utc::DATE AS day, unnest(['soft', 'hard']) AS currency,
        unnest([coalesce(soft_delta, 0) + coalesce(soft_currency_purchased, 0), hard_delta]) AS change
    FROM (SELECT DISTINCT * FROM game_events)
)
SELECT day, currency,
    sum(greatest(change, 0))::BIGINT AS gained,
    sum(greatest(-change, 0))::BIGINT AS spent,
    (sum(sum(change)) OVER (PARTITION BY currency ORDER BY day))::BIGINT AS supply
FROM changes
WHERE day IS NOT NULL AND change <> 0
GROUP BY day, currency
