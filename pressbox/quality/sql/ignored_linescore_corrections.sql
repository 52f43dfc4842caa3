WITH counted AS (
    SELECT * EXCLUDE (runs, hits, errors, leftonbase),
        try_cast(
            regexp_extract(COLUMNS('^(runs|hits|errors|leftonbase)$'), '^ *([+-]?[0-9]+) *$', 1)
            AS INT
        ) AS '\1'
    FROM linescore_feed
),
versions AS (
    SELECT * FROM counted UNION ALL BY NAME SELECT * FROM linescore
),
cells AS (
    SELECT *
    FROM versions UNPIVOT INCLUDE NULLS (sent_value FOR column_name IN (runs, hits, errors, leftonbase))
    WHERE gamepk IS NOT NULL AND inning IS NOT NULL AND half IS NOT NULL
)
SELECT file_seq, row_no, column_name, gamepk, inning, half,
    first_value(file_seq) OVER copies AS kept_file,
    first_value(sent_value) OVER copies AS kept_value,
    sent_value
FROM cells
WINDOW copies AS (PARTITION BY gamepk, inning, half, column_name ORDER BY file_seq NULLS FIRST, row_no)
QUALIFY kept_value IS DISTINCT FROM sent_value
