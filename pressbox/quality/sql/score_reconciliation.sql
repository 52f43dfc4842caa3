WITH lines AS (
    SELECT gamepk, coalesce(sum(runs) FILTER (half = 0), 0)::BIGINT AS line_away,
        coalesce(sum(runs) FILTER (half = 1), 0)::BIGINT AS line_home
    FROM linescore GROUP BY gamepk
),
plays AS (
    SELECT gamepk, count(*) FILTER (endbase = 'HM' AND NOT is_out) AS runners_scored
    FROM runner_play GROUP BY gamepk
)
SELECT gamepk, awayteamscore, hometeamscore, line_away, line_home, runners_scored,
    abs(line_away - awayteamscore) + abs(line_home - hometeamscore) = 0 AS lines_agree,
    runners_scored - awayteamscore - hometeamscore = 0 AS runners_agree
FROM game LEFT JOIN lines USING (gamepk) LEFT JOIN plays USING (gamepk)
