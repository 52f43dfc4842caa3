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
),
events AS (
    SELECT gamepk, runnerid, 'steals' AS metric FROM actions WHERE steal
    UNION ALL
    SELECT gamepk, runnerid, 'extra_bases' FROM actions WHERE attempt AND NOT is_out
    UNION ALL
    SELECT gamepk, runnerid, 'aggressive' FROM actions WHERE aggressive
),
totals AS (
    SELECT year(officialdate)::INT AS season, gametype, metric, runnerid, count(*) AS total
    FROM events JOIN game USING (gamepk)
    WHERE officialdate IS NOT NULL AND gametype IS NOT NULL
    GROUP BY ALL
)
SELECT season, gametype, metric, (row_number() OVER board)::INT AS position, runnerid, total
FROM totals
WINDOW board AS (PARTITION BY season, gametype, metric ORDER BY total DESC, runnerid)
QUALIFY position <= 10
