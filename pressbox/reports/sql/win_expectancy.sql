WITH situations AS (
    SELECT gamepk, inning, half, battingteam_score_diff, (hometeamscore > awayteamscore)::INT AS home_won
    FROM linescore JOIN game USING (gamepk)
    WHERE half IN (0, 1) AND battingteam_score_diff IS NOT NULL AND awayteamscore <> hometeamscore
)
SELECT inning, half, battingteam_score_diff, count(*) AS games,
    count(*) FILTER (half = home_won) AS wins, avg((half = home_won)::INT) AS win_rate
FROM situations
GROUP BY ALL
