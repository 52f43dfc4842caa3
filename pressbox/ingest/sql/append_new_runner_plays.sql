WITH RECURSIVE movements AS (
    SELECT file_seq, row_no, gamepk, atbatindex, playindex, runnerid,
        coalesce(COLUMNS('^(playid|runnerfullname|originbase|move_.*|outbase)$'), '') AS '\1',
        coalesce(COLUMNS('^(eventtype|movementreason)$'), '') AS '\1',
        coalesce(isout = 'True', false) AS put_out,
        row_number() OVER in_file AS place,
        [gamepk, atbatindex, playindex, runnerid]
            IS DISTINCT FROM lag([gamepk, atbatindex, playindex, runnerid]) OVER in_file AS opens
    FROM runner_feed
    WHERE COLUMNS('^(gamepk|atbatindex|playindex|runnerid)$') IS NOT NULL
    WINDOW in_file AS (PARTITION BY file_seq ORDER BY row_no)
),
steps AS MATERIALIZED (
    SELECT *, if(move_end = 'score', 'HM', move_end) AS safe_at FROM movements
),
folded AS (
    SELECT file_seq, row_no AS first_row, place, gamepk, atbatindex, playindex, runnerid, playid,
        runnerfullname,
        if(originbase = '', 'B', originbase) AS startbase,
        if(put_out, if(outbase = '4B', 'HM', outbase), safe_at) AS endbase,
        if(put_out, NULL, safe_at) AS reachedbase,
        put_out AS is_out, eventtype, movementreason, 1::BIGINT AS num_records
    FROM steps WHERE opens
    UNION ALL
    SELECT s.file_seq, f.first_row, s.place, s.gamepk, s.atbatindex, s.playindex, s.runnerid,
        s.playid, s.runnerfullname, f.startbase,
        CASE WHEN s.put_out THEN s.outbase
            WHEN s.move_end = 'score' OR s.move_end >= f.endbase THEN s.safe_at ELSE f.endbase END,
        CASE WHEN s.put_out THEN f.reachedbase
            WHEN s.move_end = 'score' OR s.move_end >= f.endbase THEN s.safe_at ELSE f.endbase END,
        f.is_out OR s.put_out,
        if(p.move_start < s.move_start, f.eventtype, s.eventtype),
        if(s.put_out OR s.move_end = 'score' OR s.move_end >= f.endbase,
            s.movementreason, f.movementreason),
        f.num_records + 1
    FROM folded f
    JOIN steps p ON p.file_seq = f.file_seq AND p.place = f.place
    JOIN steps s ON s.file_seq = f.file_seq AND s.place = f.place + 1 AND NOT s.opens
),
collapsed AS (
    SELECT * FROM folded
    QUALIFY num_records = max(num_records) OVER (PARTITION BY file_seq, first_row)
)
SELECT gamepk, atbatindex, playindex, runnerid,
    CASE WHEN regexp_full_match(playid, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
        THEN lower(playid) END AS playid,
    runnerfullname, startbase, endbase, reachedbase, is_out, eventtype, movementreason,
    startbase IN ('2B', '3B') AS is_risp,
    eventtype <> 'home_run' AND [startbase, endbase] = ['1B', '3B'] AS is_firsttothird,
    eventtype <> 'home_run' AND [startbase, endbase] = ['2B', 'HM'] AS is_secondtohome,
    file_seq
FROM collapsed ANTI JOIN runner_play USING (gamepk, atbatindex, playindex, runnerid)
QUALIFY 1 = row_number() OVER (
    PARTITION BY gamepk, atbatindex, playindex, runnerid ORDER BY file_seq, first_row
)
