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
)
SELECT * EXCLUDE (file_seq, row_no, place, versions_seen),
    CASE
        WHEN file_seq IS NULL THEN 'unchanged'
        WHEN gamepk IN (SELECT gamepk FROM game) THEN 'updated'
        ELSE 'inserted'
    END AS action,
    file_seq
FROM held
