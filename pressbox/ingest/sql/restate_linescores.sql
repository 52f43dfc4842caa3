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
kept AS (
    SELECT * FROM stretches
    QUALIFY rank() OVER (PARTITION BY gamepk ORDER BY file_seq DESC, stretch_no DESC) = 1
        AND row_number() OVER (PARTITION BY file_seq, stretch_no, inning, half ORDER BY row_no) = 1
),
scored AS (
    SELECT *,
        coalesce(sum(runs) OVER (
            PARTITION BY gamepk, half ORDER BY inning, half
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0)::BIGINT AS battingteam_score,
        2 * battingteam_score - coalesce(sum(runs) OVER (
            PARTITION BY gamepk ORDER BY inning, half
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0)::BIGINT AS battingteam_score_diff
    FROM kept
)
SELECT gamepk, inning, half, battingteamid, runs, hits, errors, leftonbase, battingteam_score,
    battingteam_score_diff, file_seq
FROM scored
UNION ALL BY NAME
SELECT * FROM linescore ANTI JOIN kept USING (gamepk)
