WITH scored AS (
    SELECT *, year(officialdate)::INT AS season
    FROM game
    WHERE officialdate IS NOT NULL AND awayteamid <> hometeamid
        AND awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL
),
sides AS (
    SELECT *, false AS at_home, awayteamid AS teamid, awayteamscore AS own, hometeamscore AS other
    FROM scored
    UNION ALL
    SELECT *, true, hometeamid, hometeamscore, awayteamscore
    FROM scored
),
courses AS (
    SELECT season, teamid, gamepk, own, other,
        count(*) FILTER (battingteam_score_diff < 0 AND half = at_home::INT) > 0 AS trailed,
        count(*) FILTER (battingteam_score_diff < 0 AND half = 1 - at_home::INT) > 0 AS led
    FROM sides JOIN linescore USING (gamepk)
    GROUP BY ALL
)
SELECT season, teamid, count(*) AS games,
    count(*) FILTER (trailed) AS games_trailed,
    count(*) FILTER (led) AS games_led,
    count(*) FILTER (trailed AND own > other) AS comeback_wins,
    count(*) FILTER (led AND own < other) AS blown_leads,
    comeback_wins / nullif(games_trailed, 0) AS comeback_rate
FROM courses
GROUP BY season, teamid
