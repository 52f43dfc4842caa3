WITH winners AS (
    SELECT gamepk, 0 AS half, awayteamid AS winnerid, awayteamname AS teamname,
        hometeamname AS opposingteamname
    FROM game WHERE awayteamscore > hometeamscore
    UNION ALL
    SELECT gamepk, 1, hometeamid, hometeamname, awayteamname
    FROM game WHERE awayteamscore < hometeamscore
)
SELECT gamepk, inning, half, battingteamid, teamname, opposingteamname, battingteam_score_diff,
    first_value(battingteam_score_diff) OVER worst_first AS largest_deficit,
    row_number() OVER worst_first = 1 AND (battingteam_score_diff < 0) IS TRUE AS is_low_point
FROM linescore JOIN winners USING (gamepk, half)
WINDOW worst_first AS (
    PARTITION BY gamepk, battingteamid ORDER BY battingteam_score_diff NULLS LAST, inning
)
