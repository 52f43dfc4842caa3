WITH outcomes AS (
    SELECT eventtype, startbase,
        CASE WHEN is_out THEN 'OUT' WHEN endbase <> '' THEN endbase ELSE 'NONE' END AS outcome,
        count(*) AS num_rows, count(DISTINCT runnerid) AS num_runners
    FROM runner_play
    GROUP BY ALL
)
SELECT *, num_rows / sum(num_rows) OVER (PARTITION BY eventtype, startbase) AS share
FROM outcomes
