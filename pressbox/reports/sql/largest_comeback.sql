WITH winners AS (
    SELECT gamepk, 0 AS half, awayteamid AS winnerid, awayteamname AS teamname,
        hometeamname AS opposingteamname
    FROM game WHERE awayteamscore > hometeamscore
    UNION ALL
    SELECT gamepk, 1, hometeamid, hometeamname, awayteamname
    FROM game WHERE awayteamscore < hometeamscore
)
SELECT gamepk, battingteamid AS teamid, teamname, opposingteamname, battingteam_score_diff AS deficit
FROM linescore JOIN winners USING (gamepk, half)
ORDER BY deficit NULLS LAST, gamepk, teamid NULLS LAST
LIMIT 1
