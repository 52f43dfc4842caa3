WITH versions AS (
    SELECT * FROM game_feed WHERE gamepk IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM game
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY gamepk ORDER BY file_seq NULLS FIRST, row_no) AS place,
        count(*) OVER (PARTITION BY gamepk) AS versions_seen
    FROM versions
),
held AS (
    SELECT DISTINCT ON (gamepk) *
    FROM numbered
    ORDER BY (place = 1 AND gamedate IS NULL) DESC, gamedate DESC NULLS LAST, place
),
credited AS (
    SELECT gametype, awayteamname AS team FROM held WHERE awayteamscore > hometeamscore
    UNION ALL
    SELECT gametype, hometeamname FROM held WHERE awayteamscore < hometeamscore
    UNION ALL
    SELECT gametype, 'TIE' FROM held WHERE (awayteamscore <> hometeamscore) IS NOT TRUE
)
SELECT team, count(*) AS num_wins
FROM credited
WHERE gametype = 'R'
GROUP BY ALL
