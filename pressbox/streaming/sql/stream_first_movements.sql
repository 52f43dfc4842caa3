WITH movements AS (
    SELECT gamepk, atbatindex, playindex, runnerid,
        coalesce(COLUMNS('^(move_start|move_end|outbase)$'), '') AS '\1',
        file_seq, row_no, eventtype, coalesce(isout = 'True', false) AS is_out
    FROM runner_feed
    WHERE COLUMNS('^(gamepk|atbatindex|playindex|runnerid)$') IS NOT NULL
)
SELECT DISTINCT ON (gamepk, atbatindex, playindex, runnerid, move_start, move_end, outbase) *
FROM movements
ORDER BY file_seq, row_no
