SELECT gamepk, 'orphan_lines' AS problem, count(*) AS num_rows
FROM linescore ANTI JOIN game USING (gamepk) GROUP BY gamepk
UNION ALL
SELECT gamepk, 'orphan_plays', count(*) FROM runner_play ANTI JOIN game USING (gamepk) GROUP BY gamepk
UNION ALL
SELECT gamepk, 'no_lines', 0 FROM game ANTI JOIN linescore USING (gamepk) WHERE codedgamestate = 'F'
UNION ALL
SELECT gamepk, 'no_plays', 0 FROM game ANTI JOIN runner_play USING (gamepk) WHERE codedgamestate = 'F'
UNION ALL
SELECT gamepk, 'wrong_team', count(*)
FROM linescore JOIN game USING (gamepk)
WHERE half IN (0, 1) AND battingteamid IS DISTINCT FROM if(half = 0, awayteamid, hometeamid)
GROUP BY gamepk
