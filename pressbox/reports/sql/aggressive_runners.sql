WITH actions AS (
    SELECT *,
        eventtype IN ('stolen_base_2b', 'stolen_base_3b', 'stolen_base_home') AS steal,
        regexp_full_match(eventtype, '(pickoff_)?caught_stealing_(2b|3b|home)') AS caught,
        eventtype IN ('pickoff_1b', 'pickoff_2b', 'pickoff_3b') AS pickoff,
        [eventtype, startbase, coalesce(endbase, '')] IN (
            ['single', '1B', '3B'], ['single', '1B', 'HM'], ['single', '2B', 'HM'],
            ['double', '1B', 'HM']
        ) AS attempt,
        steal OR caught OR pickoff OR attempt AS aggressive
    FROM runner_play
)
SELECT runnerid, runnerfullname, count(*) FILTER (aggressive) AS num_aggresive_actions
FROM actions
GROUP BY ALL
HAVING num_aggresive_actions >= 1
ORDER BY 3 DESC, 1, 2
LIMIT 10
