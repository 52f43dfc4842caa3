WITH credited AS (
    SELECT gametype, awayteamname AS team FROM game WHERE awayteamscore > hometeamscore
    UNION ALL
    SELECT gametype, hometeamname FROM game WHERE awayteamscore < hometeamscore
    UNION ALL
    SELECT gametype, 'TIE' FROM game WHERE (awayteamscore <> hometeamscore) IS NOT TRUE
)
SELECT team, count(*) AS num_wins
FROM credited
WHERE gametype = 'R'
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 5
