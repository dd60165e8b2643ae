WITH occurrences AS (
    SELECT player_id, lower(event_type) AS kind, event_time_utc AS moment FROM game_events WHERE kind <> 'purchase'
    UNION ALL
    SELECT player_id, 'purchase', purchase_time_utc FROM purchases WHERE price_eur > 0
), first_week AS (
    SELECT * FROM occurrences JOIN players USING (player_id) WHERE moment < created_at_utc + INTERVAL 168 HOUR
), account AS (
    SELECT player_id, created_at_utc AS reached FROM players
), match_start AS (
    SELECT player_id, min(moment) AS reached FROM first_week JOIN account USING (player_id)
    WHERE kind = 'match_start' AND moment >= account.reached GROUP BY player_id
), match_end AS (
    SELECT player_id, min(moment) AS reached FROM first_week JOIN match_start USING (player_id)
    WHERE kind = 'match_end' AND moment >= match_start.reached GROUP BY player_id
), level_up AS (
    SELECT player_id, min(moment) AS reached FROM first_week JOIN match_end USING (player_id)
    WHERE kind = 'level_up' AND moment >= match_end.reached GROUP BY player_id
), shop_open AS (
    SELECT player_id, min(moment) AS reached FROM first_week JOIN level_up USING (player_id)
    WHERE kind = 'shop_open' AND moment >= level_up.reached GROUP BY player_id
), purchase AS (
    SELECT player_id, min(moment) AS reached FROM first_week JOIN shop_open USING (player_id)
    WHERE kind = 'purchase' AND moment >= shop_open.reached GROUP BY player_id
), steps AS (
    SELECT platform,
        unnest([1, 2, 3, 4, 5, 6]) AS step,
        unnest(['account', 'match_start', 'match_end', 'level_up', 'shop_open', 'purchase']) AS step_name,
        unnest([
            count(*), count(match_start.reached), count(match_end.reached),
            count(level_up.reached), count(shop_open.reached), count(purchase.reached)
        ]) AS players
    FROM players
    LEFT JOIN match_start USING (player_id)
    LEFT JOIN match_end USING (player_id)
    LEFT JOIN level_up USING (player_id)
    LEFT JOIN shop_open USING (player_id)
    LEFT JOIN purchase USING (player_id)
    GROUP BY platform
)
SELECT *, players / nullif(lag(players) OVER (PARTITION BY platform ORDER BY step), 0) AS conversion FROM steps
