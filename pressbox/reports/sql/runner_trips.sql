WITH marked AS (
    SELECT *,
        startbase = 'B' OR lag(is_out OR endbase IS NOT DISTINCT FROM 'HM', 1, true) OVER own AS sets_out
    FROM runner_play
    WINDOW own AS (PARTITION BY gamepk, runnerid ORDER BY atbatindex, playindex)
),
numbered AS (
    SELECT *, (sum(sets_out::INT) OVER own)::INT AS trip_no, row_number() OVER own AS place
    FROM marked
    WINDOW own AS (PARTITION BY gamepk, runnerid ORDER BY atbatindex, playindex)
)
SELECT gamepk, runnerid, trip_no, min(atbatindex) AS first_atbat,
    first(eventtype ORDER BY place) AS first_event, last(endbase ORDER BY place) AS last_base,
    count(*) AS plays,
    count(*) FILTER (eventtype IN ('stolen_base_2b', 'stolen_base_3b', 'stolen_base_home')) AS steals,
    last(CASE WHEN is_out THEN 'out' WHEN endbase = 'HM' THEN 'scored' ELSE 'left' END ORDER BY place)
        AS result
FROM numbered
GROUP BY ALL
