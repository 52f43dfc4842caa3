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
