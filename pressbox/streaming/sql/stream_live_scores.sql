WITH counted AS (
    SELECT * EXCLUDE (runs, hits, errors, leftonbase),
        try_cast(
            regexp_extract(COLUMNS('^(runs|hits|errors|leftonbase)$'), '^ *([+-]?[0-9]+) *$', 1)
            AS INT
        ) AS '\1'
    FROM linescore_feed
),
latest AS (
    SELECT * FROM counted
    WHERE gamepk IS NOT NULL AND inning IS NOT NULL AND half IN (0, 1)
    QUALIFY file_seq = max(file_seq) OVER (PARTITION BY gamepk)
        AND row_no = max(row_no) OVER (PARTITION BY gamepk, file_seq, inning, half)
)
SELECT gamepk, file_seq, max(l.inning) AS inning, last(l.half ORDER BY l.inning, l.half) AS half,
    count(*) AS half_innings,
    coalesce(sum(runs) FILTER (l.half = 0), 0)::BIGINT AS away_runs,
    coalesce(sum(runs) FILTER (l.half = 1), 0)::BIGINT AS home_runs
FROM latest l
GROUP BY gamepk, file_seq
