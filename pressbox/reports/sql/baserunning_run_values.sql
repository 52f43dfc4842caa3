WITH RECURSIVE plays AS MATERIALIZED (
    SELECT gamepk, atbatindex, playindex,
        row_number() OVER (PARTITION BY gamepk ORDER BY atbatindex, playindex) AS place,
        count(*) FILTER (is_out)::INT AS outs_made,
        count(*) FILTER (NOT is_out AND endbase = 'HM')::INT AS runs,
        bit_or(CASE startbase WHEN '1B' THEN 1 WHEN '2B' THEN 2 WHEN '3B' THEN 4 ELSE 0 END) AS gone,
        bit_or(CASE if(is_out, '', endbase) WHEN '1B' THEN 1 WHEN '2B' THEN 2 WHEN '3B' THEN 4 ELSE 0 END)
            AS come
    FROM runner_play
    GROUP BY gamepk, atbatindex, playindex
),
states AS (
    SELECT *, 1 AS half_no, 0 AS outs_before, 0 AS bases_before FROM plays WHERE place = 1
    UNION ALL
    SELECT p.*,
        s.half_no + (s.outs_before + s.outs_made >= 3)::INT,
        if(s.outs_before + s.outs_made >= 3, 0, s.outs_before + s.outs_made),
        if(s.outs_before + s.outs_made >= 3, 0, (s.bases_before & (7 - s.gone)) | s.come)
    FROM states s JOIN plays p ON p.gamepk = s.gamepk AND p.place = s.place + 1
),
complete AS (
    SELECT *, sum(runs) OVER (PARTITION BY gamepk, half_no ORDER BY place DESC) AS remaining
    FROM states
    QUALIFY sum(outs_made) OVER (PARTITION BY gamepk, half_no) >= 3
),
actions AS (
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
expected AS (
    SELECT *, avg(remaining) OVER (PARTITION BY outs_before, bases_before) AS worth FROM complete
),
valued AS (
    SELECT gamepk, atbatindex, playindex,
        runs + lead(worth, 1, 0) OVER (PARTITION BY gamepk, half_no ORDER BY place) - worth AS gain
    FROM expected
),
shares AS (
    SELECT runnerid, gain / count(*) OVER (PARTITION BY gamepk, atbatindex, playindex) AS part
    FROM actions JOIN valued USING (gamepk, atbatindex, playindex)
    WHERE steal OR caught OR pickoff
)
SELECT runnerid, count(*) AS actions, sum(greatest(part, 0)) AS runs_gained,
    sum(greatest(-part, 0)) AS runs_lost
FROM shares
GROUP BY ALL
