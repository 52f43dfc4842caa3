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
SELECT runnerid, count(*) AS chances, count(*) FILTER (attempt) AS attempts,
    count(*) FILTER (attempt AND NOT is_out) AS taken,
    count(*) FILTER (attempt AND is_out) AS thrown_out,
    attempts / chances AS attempt_rate, taken / nullif(attempts, 0) AS success_rate
FROM actions
WHERE [eventtype, startbase] IN (['single', '1B'], ['single', '2B'], ['double', '1B'])
GROUP BY runnerid
