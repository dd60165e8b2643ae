SELECT team_id, count(*) AS leader_count
FROM team_memberships
WHERE is_leader = 1
GROUP BY team_id
HAVING leader_count > 1
