SELECT gamepk, half, [awayteamname, hometeamname][half + 1] AS teamname,
    string_agg(coalesce(runs::VARCHAR, 'x'), ' ' ORDER BY inning) AS line,
    count(*) AS innings, sum(runs)::BIGINT AS runs, sum(hits)::BIGINT AS hits,
    sum(errors)::BIGINT AS errors, sum(leftonbase)::BIGINT AS leftonbase
FROM linescore LEFT JOIN game USING (gamepk)
WHERE half IN (0, 1)
GROUP BY ALL
