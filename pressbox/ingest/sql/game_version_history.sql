WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT file_seq, row_no, gamepk, gamedate,
        row_number() OVER (PARTITION BY gamepk ORDER BY file_seq, row_no) AS place
    FROM game_feed
    WHERE gamepk IS NOT NULL
),
applied AS (
    SELECT n.*, g.gamedate AS held_gamedate, g.gamepk IS NULL AS is_first
    FROM numbered n LEFT JOIN game g ON g.gamepk = n.gamepk
    WHERE place = 1
    UNION ALL
    SELECT n.*, if(a.is_first OR a.gamedate > a.held_gamedate, a.gamedate, a.held_gamedate), false
    FROM applied a JOIN numbered n ON n.gamepk = a.gamepk AND n.place = a.place + 1
),
decided AS (
    SELECT *,
        CASE
            WHEN is_first THEN 'inserted'
            WHEN gamedate > held_gamedate THEN 'replaced'
            WHEN gamedate = held_gamedate THEN 'ignored_equal'
            WHEN gamedate < held_gamedate THEN 'ignored_older'
            ELSE 'ignored_undated'
        END AS action
    FROM applied
)
SELECT file_seq, row_no, gamepk, gamedate, held_gamedate, action,
    (
        SELECT min(later.file_seq) FROM decided later
        WHERE later.gamepk = j.gamepk AND later.place > j.place AND later.action = 'replaced'
            AND j.action IN ('inserted', 'replaced')
    ) AS superseded_by,
    action IN ('inserted', 'replaced') AND place = max(place)
        FILTER (action IN ('inserted', 'replaced')) OVER (PARTITION BY gamepk) AS is_current
FROM decided j
