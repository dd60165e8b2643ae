WITH current_sessions AS (
    FROM (FROM sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1)
    WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
), played AS (
    SELECT session_id, count(*) AS event_count,
        count(DISTINCT match_id) FILTER (lower(event_type) = 'match_end') AS matches,
        count(DISTINCT match_id) FILTER (lower(event_type) = 'match_end' AND match_outcome = 'win') AS wins,
        sum(coalesce(soft_delta, 0) + coalesce(soft_currency_purchased, 0)) AS soft_change,
        sum(hard_delta) AS hard_change,
        last(event_type ORDER BY event_time_utc, event_id) FILTER (event_time_utc IS NOT NULL) AS last_event_type
    FROM (SELECT DISTINCT ON (event_id) * FROM game_events)
    GROUP BY session_id
), spent AS (
    SELECT session_id, count(*) AS purchase_count, sum(price_eur) AS cents
    FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases)
    GROUP BY session_id
)
SELECT session_id, player_id, session_start_utc, duration_sec,
    row_number() OVER (PARTITION BY player_id ORDER BY session_start_utc, session_id) AS session_number,
    coalesce(event_count, 0) AS event_count, coalesce(matches, 0) AS matches, coalesce(wins, 0) AS wins,
    coalesce(soft_change, 0)::BIGINT AS soft_change, coalesce(hard_change, 0)::BIGINT AS hard_change,
    coalesce(purchase_count, 0) AS purchase_count, coalesce(cents, 0) / 100 AS revenue_eur, last_event_type
FROM current_sessions LEFT JOIN played USING (session_id) LEFT JOIN spent USING (session_id)
