WITH RECURSIVE stays AS (
    SELECT DISTINCT player_id, team_id FROM team_memberships JOIN teams USING (team_id)
), links AS (
    SELECT DISTINCT a.team_id AS here, b.team_id AS there FROM stays a JOIN stays b USING (player_id)
), reachable AS (
    SELECT team_id, team_id AS other FROM teams
    UNION
    SELECT team_id, there FROM reachable JOIN links ON here = other
), placed AS (
    SELECT team_id, min(other) AS network_id FROM reachable GROUP BY team_id
)
SELECT team_id, network_id,
    (SELECT count(*) FROM placed o WHERE o.network_id = p.network_id) AS network_teams,
    (
        SELECT count(DISTINCT player_id) FROM placed o JOIN stays USING (team_id) WHERE o.network_id = p.network_id
    ) AS network_players
FROM placed p
