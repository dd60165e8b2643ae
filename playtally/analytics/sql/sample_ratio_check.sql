WITH assigned AS (
    SELECT experiment_name, player_id, list(DISTINCT lower(variant)) AS given FROM experiment_assignments GROUP BY ALL
), counts AS (
    SELECT experiment_name,
        count(*) FILTER (given = ['control']) AS control_players,
        count(*) FILTER (given = ['a']) AS a_players,
        count(*) FILTER (given = ['b']) AS b_players,
        count(*) FILTER (len(given) = 1 AND given[1] NOT IN ('control', 'a', 'b')) AS other_players,
        count(*) FILTER (len(given) > 1) AS conflicted,
        nullif(control_players + a_players + b_players, 0) AS n
    FROM assigned
    GROUP BY experiment_name
)
SELECT * EXCLUDE (n),
    (control_players - n / 2) ** 2 / (n / 2)
        + (a_players - n / 4) ** 2 / (n / 4)
        + (b_players - n / 4) ** 2 / (n / 4) AS chi_square,
    chi_square > 13.816 AS mismatch
FROM counts
