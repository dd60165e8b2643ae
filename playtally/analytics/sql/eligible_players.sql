WITH calendar AS (
    SELECT DATE '2025-01-01' + n::INTEGER AS day FROM range(180) numbers(n)
), seen AS (
    SELECT player_id, created_at_utc::DATE AS created, coalesce(max(session_start_utc)::DATE, created) AS last_seen
    FROM players LEFT JOIN sessions USING (player_id)
    GROUP BY player_id, created
)
SELECT day, player_id
FROM calendar JOIN seen ON day >= created AND (last_seen >= DATE '2025-05-31' OR day <= last_seen)
