WITH versions AS (
    SELECT gamepk, gamedate, codedgamestate FROM game
    UNION ALL
    SELECT gamepk, gamedate, codedgamestate FROM game_feed WHERE gamepk IS NOT NULL
)
SELECT gamepk, count(DISTINCT gamedate) AS num_dates, min(gamedate) AS first_gamedate,
    max(gamedate) AS last_gamedate, (last_gamedate::DATE - first_gamedate::DATE)::INT AS days_moved,
    count(*) FILTER (codedgamestate = 'D') > 0 AS was_postponed,
    count(*) FILTER (codedgamestate = 'U') > 0 AS was_suspended
FROM versions
GROUP BY gamepk
HAVING num_dates > 1
