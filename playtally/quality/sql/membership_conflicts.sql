WITH stays AS (
    SELECT *, coalesce(left_at_utc, TIMESTAMP 'infinity') AS ended FROM team_memberships
), checked AS (
    SELECT membership_id,
        unnest([
            CASE WHEN ended < joined_at_utc THEN 'ends_before_start' END,
            CASE WHEN EXISTS (
                FROM stays o
                WHERE o.player_id = s.player_id
                    AND (o.joined_at_utc, o.membership_id) < (s.joined_at_utc, s.membership_id)
                    AND s.joined_at_utc < least(o.ended, s.ended)
            ) THEN 'overlaps_earlier_stay' END,
            CASE WHEN joined_at_utc < created_at_utc THEN 'before_team_created' END,
            CASE WHEN joined_at_utc > disbanded_at_utc OR ended > disbanded_at_utc THEN 'after_team_disbanded' END
        ]) AS problem,
        player_id, team_id
    FROM stays s LEFT JOIN teams USING (team_id)
)
SELECT * FROM checked WHERE problem IS NOT NULL
