WITH steals (eventtype, stolen_from) AS (
    VALUES ('stolen_base_2b', '1B'), ('stolen_base_3b', '2B'), ('stolen_base_home', '3B')
)
SELECT runnerid,
    count(stolen_from) FILTER (is_out) AS steals_while_out,
    count(*) FILTER (NOT is_out AND startbase <> stolen_from) AS steals_from_elsewhere,
    count(*) FILTER (
        endbase = '4B'
        AND [eventtype, startbase] IN (['single', '1B'], ['single', '2B'], ['double', '1B'])
    ) AS attempts_missed
FROM runner_play LEFT JOIN steals USING (eventtype)
GROUP BY runnerid
HAVING steals_while_out + steals_from_elsewhere + attempts_missed > 0
