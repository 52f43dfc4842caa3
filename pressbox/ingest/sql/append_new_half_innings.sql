WITH counted AS (
    SELECT * EXCLUDE (runs, hits, errors, leftonbase),
        try_cast(
            regexp_extract(COLUMNS('^(runs|hits|errors|leftonbase)$'), '^ *([+-]?[0-9]+) *$', 1)
            AS INT
        ) AS '\1'
    FROM linescore_feed
),
marked AS (
    SELECT *, gamepk IS DISTINCT FROM lag(gamepk) OVER (PARTITION BY file_seq ORDER BY row_no) AS opens
    FROM counted
    WHERE gamepk IS NOT NULL AND inning IS NOT NULL AND half IN (0, 1)
),
stretches AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY file_seq ORDER BY row_no))::BIGINT AS stretch_no
    FROM marked
),
scored AS (
    SELECT *,
        coalesce(sum(runs) OVER (
            PARTITION BY file_seq, stretch_no, half ORDER BY row_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0)::BIGINT AS battingteam_score,
        2 * battingteam_score - coalesce(sum(runs) OVER (
            PARTITION BY file_seq, stretch_no ORDER BY row_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0)::BIGINT AS battingteam_score_diff
    FROM stretches
)
SELECT gamepk, inning, half, battingteamid, runs, hits, errors, leftonbase, battingteam_score,
    battingteam_score_diff, file_seq
FROM scored ANTI JOIN linescore USING (gamepk, inning, half)
QUALIFY row_number() OVER (PARTITION BY gamepk, inning, half ORDER BY file_seq, row_no) = 1
