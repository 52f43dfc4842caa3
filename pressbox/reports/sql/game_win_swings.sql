WITH situations AS (
    SELECT gamepk, inning, half, battingteam_score_diff, (hometeamscore > awayteamscore)::INT AS home_won
    FROM linescore JOIN game USING (gamepk)
    WHERE half IN (0, 1) AND battingteam_score_diff IS NOT NULL AND awayteamscore <> hometeamscore
),
chances AS (
    SELECT *, avg(home_won) OVER (PARTITION BY inning, half, battingteam_score_diff) AS chance
    FROM situations
),
swings AS (
    SELECT *,
        abs(chance - coalesce(lead(chance) OVER (PARTITION BY gamepk ORDER BY inning, half), home_won))
            AS swing
    FROM chances
)
SELECT gamepk, count(*) AS half_innings, sum(swing) AS total_swing, max(swing) AS largest_swing,
    min(if(home_won = 1, chance, 1 - chance)) AS winner_low
FROM swings
GROUP BY gamepk
