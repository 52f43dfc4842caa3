WITH spellings AS (
    SELECT runnerid, runnerfullname, count(*) AS num_rows, count(DISTINCT gamepk) AS num_games
    FROM runner_play
    GROUP BY ALL
)
SELECT *, num_rows / sum(num_rows) OVER (PARTITION BY runnerid) AS share,
    first_value(runnerfullname) OVER (
        PARTITION BY runnerid ORDER BY runnerfullname = '', num_rows DESC, runnerfullname
    ) AS preferred_name
FROM spellings
QUALIFY count(*) OVER (PARTITION BY runnerid) > 1
