WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY gamepk ORDER BY file_seq NULLS FIRST, row_no) AS place
    FROM (SELECT * FROM game_feed UNION ALL BY NAME SELECT * FROM game)
),
seasons AS (
    SELECT DISTINCT ON (gamepk) gamepk, year(officialdate)::INT AS season
    FROM versions
    ORDER BY (place = 1 AND gamedate IS NULL) DESC, gamedate DESC NULLS LAST, place
),
records AS (
    SELECT * FROM runner_feed
    WHERE gamepk IS NOT NULL AND atbatindex IS NOT NULL AND playindex IS NOT NULL
        AND runnerid IS NOT NULL
),
batters AS (
    SELECT file_seq, gamepk, atbatindex, playindex, arg_min(runnerid, row_no) AS batter
    FROM records
    WHERE coalesce(originbase, '') = ''
    GROUP BY ALL
),
runs AS (
    SELECT DISTINCT ON (gamepk, atbatindex, playindex, runnerid) *
    FROM records
    LEFT JOIN batters USING (file_seq, gamepk, atbatindex, playindex)
    LEFT JOIN seasons USING (gamepk)
    WHERE move_end = 'score' AND isout IS DISTINCT FROM 'True'
    ORDER BY file_seq, row_no
),
credits AS (
    SELECT season, runnerid AS playerid, 'scored' AS credit FROM runs
    UNION ALL SELECT season, batter, 'batted' FROM runs WHERE rbi = 'True'
    UNION ALL SELECT season, responsiblepitcherid, 'charged' FROM runs
    UNION ALL SELECT season, responsiblepitcherid, 'earned' FROM runs WHERE earned = 'True'
)
SELECT season, playerid,
    count(*) FILTER (credit = 'scored') AS runs_scored,
    count(*) FILTER (credit = 'batted') AS runs_batted_in,
    count(*) FILTER (credit = 'charged') AS runs_charged,
    count(*) FILTER (credit = 'earned') AS earned_runs
FROM credits
GROUP BY season, playerid
