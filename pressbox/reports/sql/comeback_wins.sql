WITH winners AS (
    SELECT gamepk, 0 AS half, awayteamid AS winnerid, awayteamname AS teamname,
        hometeamname AS opposingteamname
    FROM game WHERE awayteamscore > hometeamscore
    UNION ALL
    SELECT gamepk, 1, hometeamid, hometeamname, awayteamname
    FROM game WHERE awayteamscore < hometeamscore
)
SELECT battingteamid, teamname, count(DISTINCT gamepk) AS num_comebacks
FROM linescore JOIN winners USING (gamepk, half)
WHERE battingteam_score_diff < 0
GROUP BY ALL
ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST
LIMIT 5
