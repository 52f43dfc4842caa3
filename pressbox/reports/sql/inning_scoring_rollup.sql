WITH played AS (
    SELECT gamepk, year(officialdate)::INT AS season, gametype, inning, runs AS scored
    FROM linescore JOIN game USING (gamepk)
    WHERE runs IS NOT NULL AND officialdate IS NOT NULL AND gametype IS NOT NULL
)
SELECT (grouping(season) + grouping(gametype) + grouping(inning))::INT AS level,
    season, gametype, inning, count(DISTINCT gamepk) AS games, count(*) AS half_innings,
    sum(scored)::BIGINT AS runs, max(scored) AS most_runs,
    count(*) FILTER (scored = 0) AS scoreless, avg(scored) AS runs_per_half
FROM played
GROUP BY ROLLUP (season, gametype, inning)
