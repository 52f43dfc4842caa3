WITH scored AS (
    SELECT *, year(officialdate)::INT AS season
    FROM game
    WHERE gametype = 'R' AND officialdate IS NOT NULL AND awayteamid <> hometeamid
        AND awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL
),
sides AS (
    SELECT *, false AS at_home, awayteamid AS teamid, awayteamscore AS own, hometeamscore AS other
    FROM scored
    UNION ALL
    SELECT *, true, hometeamid, hometeamscore, awayteamscore
    FROM scored
),
numbered AS (
    SELECT *, CASE WHEN own > other THEN 'W' WHEN own < other THEN 'L' END AS result,
        row_number() OVER (
            PARTITION BY season, teamid ORDER BY officialdate, gamedate NULLS LAST, gamepk
        ) AS place
    FROM sides
),
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY season, teamid, result ORDER BY place) AS island
    FROM numbered
    WHERE result IS NOT NULL
)
SELECT season, teamid, arg_min(gamepk, place) AS first_gamepk, arg_max(gamepk, place) AS last_gamepk,
    result, count(*) AS length, min(officialdate) AS first_date, max(officialdate) AS last_date
FROM islands
GROUP BY season, teamid, result, island
