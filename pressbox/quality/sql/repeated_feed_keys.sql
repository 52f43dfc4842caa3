WITH records AS (
    SELECT 'games' AS feed, gamepk, NULL::INT AS inning, NULL::INT AS half, file_seq,
        dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (file_seq, row_no)))) AS content
    FROM game_feed WHERE gamepk IS NOT NULL
    UNION ALL
    SELECT 'linescores', gamepk, inning, half, file_seq,
        dense_rank() OVER (ORDER BY battingteamid, runs, hits, errors, leftonbase)
    FROM linescore_feed WHERE gamepk IS NOT NULL AND inning IS NOT NULL AND half IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY feed, gamepk, inning, half, file_seq) AS in_file
    FROM records
)
SELECT feed, gamepk, inning, half, count(*) AS num_records, count(DISTINCT file_seq) AS num_files,
    max(in_file) AS most_in_one_file, count(DISTINCT content) AS num_versions,
    min(file_seq) AS first_file, max(file_seq) AS last_file
FROM counted
GROUP BY ALL
HAVING num_records > 1
