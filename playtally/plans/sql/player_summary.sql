WITH current_sessions AS (
    SELECT * FROM sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1
        AND player_id IS NOT NULL AND session_start_utc IS NOT NULL
), played AS (
    SELECT player_id, min(session_start_utc)::DATE AS first_day, max(session_start_utc)::DATE AS last_day,
        count(DISTINCT session_start_utc::DATE) AS active_days, count(*) AS session_count,
        sum(duration_sec) FILTER (duration_sec > 0) AS play_sec
    FROM current_sessions
    GROUP BY player_id
), progressed AS (
    SELECT player_id, max(level) AS top_level,
        count(DISTINCT match_id) FILTER (lower(event_type) = 'match_end') AS matches
    FROM game_events
    GROUP BY player_id
), spent AS (
    SELECT player_id, sum(price_eur) AS cents, min(purchase_time_utc) FILTER (price_eur > 0) AS first_purchase_at
    FROM (SELECT DISTINCT * FROM purchases)
    GROUP BY player_id
), teamed AS (
    SELECT player_id, last(team_id ORDER BY joined_at_utc, membership_id) AS team_id
    FROM team_memberships
    WHERE left_at_utc IS NULL
    GROUP BY player_id
)
SELECT player_id, first_day, last_day,
    coalesce(active_days, 0) AS active_days,
    coalesce(session_count, 0) AS session_count,
    coalesce(play_sec, 0)::BIGINT AS play_sec,
    coalesce(matches, 0) AS matches,
    top_level,
    coalesce(cents, 0) / 100 AS total_spend_eur,
    first_purchase_at, team_id
FROM players
LEFT JOIN played USING (player_id)
LEFT JOIN progressed USING (player_id)
LEFT JOIN spent USING (player_id)
LEFT JOIN teamed USING (player_id)
