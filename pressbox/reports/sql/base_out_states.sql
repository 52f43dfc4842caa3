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
)
SELECT gamepk, atbatindex, playindex, half_no, outs_before, bases_before, outs_made, runs
FROM states
