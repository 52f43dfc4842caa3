WITH bad_values AS (
    WITH cells AS (
        SELECT 'games' AS feed, file_seq, row_no, 'gamepk' AS column_name, gamepk::VARCHAR AS value
        FROM game_feed
        UNION ALL
        SELECT 'linescores', file_seq::BIGINT, row_no::BIGINT, column_name, value
        FROM (SELECT COLUMNS(*)::VARCHAR FROM linescore_feed)
        UNPIVOT INCLUDE NULLS (
            value FOR column_name IN (gamepk, inning, half, runs, hits, errors, leftonbase)
        )
        UNION ALL
        SELECT 'runners', file_seq::BIGINT, row_no::BIGINT, column_name, value
        FROM (SELECT COLUMNS(*)::VARCHAR FROM runner_feed)
        UNPIVOT INCLUDE NULLS (
            value FOR column_name
            IN (gamepk, atbatindex, playindex, runnerid, runnerfullname, eventtype, playid)
        )
    )
    SELECT feed, file_seq, row_no, column_name,
        CASE
            WHEN column_name = 'playid' THEN 'bad_uuid'
            WHEN column_name IN ('runs', 'hits', 'errors', 'leftonbase') THEN 'bad_integer'
            ELSE 'missing'
        END AS rule,
        value
    FROM cells
    WHERE CASE rule
        WHEN 'missing' THEN value IS NULL
        WHEN 'bad_uuid' THEN
            NOT regexp_full_match(value, '|[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
        ELSE value IS NOT NULL AND (value <> '' OR column_name <> 'runs')
            AND try_cast(regexp_extract(value, '^ *([+-]?[0-9]+) *$', 1) AS INT) IS NULL
    END
),
bad_order AS (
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
),
bad AS (
    SELECT feed, file_seq, row_no FROM bad_values
    UNION
    SELECT 'linescores', file_seq, row_no FROM bad_order
    UNION
    SELECT 'games', file_seq, row_no FROM game_feed
    QUALIFY count(*) OVER (PARTITION BY file_seq, gamepk) > 1
),
records AS (
    SELECT 'games' AS feed, file_seq, row_no FROM game_feed
    UNION ALL
    SELECT 'linescores', file_seq, row_no FROM linescore_feed
    UNION ALL
    SELECT 'runners', file_seq, row_no FROM runner_feed
),
files AS (
    SELECT file_seq, delivery_id, feed, count(records.row_no) AS num_records,
        count(bad.row_no) AS num_bad
    FROM feed_files LEFT JOIN records USING (feed, file_seq) LEFT JOIN bad USING (feed, file_seq, row_no)
    GROUP BY ALL
)
SELECT file_seq, delivery_id, feed,
    CASE
        WHEN sum(num_bad) OVER (PARTITION BY delivery_id, feed ORDER BY file_seq) > num_bad
            THEN 'skipped'
        WHEN num_bad > 0 THEN 'rejected'
        ELSE 'loaded'
    END AS status,
    num_records, num_bad
FROM files
