WITH appearances AS (
    SELECT awayteamid AS teamid, awayteamname AS teamname, officialdate FROM game
    UNION ALL
    SELECT hometeamid, hometeamname, officialdate FROM game
),
spellings AS (
    SELECT teamid, teamname, count(*) AS num_games, min(officialdate) AS first_date,
        max(officialdate) AS last_date
    FROM appearances
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY teamid ORDER BY last_date DESC, num_games DESC, teamname) = 1
        AS is_current,
    count(*) OVER (PARTITION BY teamname) > 1 AS is_shared
FROM spellings
