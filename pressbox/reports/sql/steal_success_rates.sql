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
counts AS (
    SELECT year(officialdate)::INT AS season, runnerid, count(*) FILTER (steal) AS steals,
        count(*) FILTER (actions.caught) AS caught, count(*) FILTER (pickoff) AS picked_off
    FROM actions JOIN game USING (gamepk)
    WHERE gametype = 'R' AND officialdate IS NOT NULL AND (steal OR actions.caught OR pickoff)
    GROUP BY ALL
)
SELECT *, steals / nullif(steals + caught, 0) AS success_rate,
    sum(steals) OVER whole / nullif(sum(steals + caught) OVER whole, 0) AS season_rate
FROM counts
WINDOW whole AS (PARTITION BY season)
