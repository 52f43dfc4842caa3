WITH movements AS (
    SELECT file_seq, row_no, gamepk, atbatindex, playindex, runnerid,
        coalesce(COLUMNS('^(move_start|move_end|outbase|isout)$'), '') AS '\1',
        row_number() OVER (PARTITION BY file_seq ORDER BY row_no) AS place
    FROM runner_feed
    WHERE COLUMNS('^(gamepk|atbatindex|playindex|runnerid)$') IS NOT NULL
)
SELECT file_seq, row_no, gamepk, atbatindex, playindex, runnerid, lag(row_no) OVER own AS previous_row,
    CASE
        WHEN lag(place) OVER own < place - 1 THEN 'split'
        WHEN lag([move_start, move_end, outbase, isout]) OVER own
            = [move_start, move_end, outbase, isout] THEN 'repeated'
        WHEN lag(isout) OVER own = 'True' THEN 'after_out'
        WHEN lag(move_end) OVER own <> move_start THEN 'gap'
    END AS problem
FROM movements
WINDOW own AS (PARTITION BY file_seq, gamepk, atbatindex, playindex, runnerid ORDER BY row_no)
QUALIFY problem IS NOT NULL
