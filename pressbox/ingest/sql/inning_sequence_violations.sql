WITH marked AS (
    SELECT *,
        row_number() OVER in_file = 1 OR gamepk IS DISTINCT FROM lag(gamepk) OVER in_file AS opens,
        if(opens, NULL, lag(inning) OVER in_file) AS previous_inning
    FROM linescore_feed
    WINDOW in_file AS (PARTITION BY file_seq ORDER BY row_no)
)
SELECT file_seq, row_no, gamepk, inning, half, previous_inning,
    CASE
        WHEN half IS NULL OR half NOT IN (0, 1) THEN 'bad_half'
        WHEN opens AND (inning = 1 AND half = 0) IS NOT TRUE THEN 'bad_start'
        WHEN NOT opens AND (inning = previous_inning::BIGINT + 1 - half) IS NOT TRUE THEN 'bad_step'
    END AS rule
FROM marked
WHERE rule IS NOT NULL
