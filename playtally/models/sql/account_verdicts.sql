WITH accounts AS (
    SELECT player_id, count(*) AS reviews,
        list(verdict ORDER BY reviewed_at_utc, review_id) FILTER (verdict IS NOT NULL) AS verdicts,
        max(reviewed_at_utc) FILTER (verdict IS NOT NULL) AS decided_at_utc
    FROM (SELECT DISTINCT * FROM account_reviews)
    GROUP BY player_id
)
SELECT player_id, reviews, verdicts[-1] AS verdict, decided_at_utc,
    verdicts[1] IS DISTINCT FROM verdicts[-1] AS overturned
FROM accounts
