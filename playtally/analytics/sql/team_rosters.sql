SELECT team_id, tier_level, max_members,
    disbanded_at_utc IS NOT NULL AS disbanded,
    count(DISTINCT player_id) FILTER (left_at_utc IS NULL) AS members,
    count(DISTINCT player_id) - members AS former_members,
    first(player_id ORDER BY membership_id) FILTER (left_at_utc IS NULL AND is_leader = 1) AS leader_id,
    members > max_members AS over_capacity
FROM teams LEFT JOIN team_memberships USING (team_id)
GROUP BY 1, 2, 3, 4
