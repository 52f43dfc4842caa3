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
winners AS (
    SELECT gamepk, 0 AS half, awayteamid AS winnerid, awayteamname AS teamname,
        hometeamname AS opposingteamname
    FROM game WHERE awayteamscore > hometeamscore
    UNION ALL
    SELECT gamepk, 1, hometeamid, hometeamname, awayteamname
    FROM game WHERE awayteamscore < hometeamscore
),
credited AS (
    SELECT gametype, awayteamname AS team FROM game WHERE awayteamscore > hometeamscore
    UNION ALL
    SELECT gametype, hometeamname FROM game WHERE awayteamscore < hometeamscore
    UNION ALL
    SELECT gametype, 'TIE' FROM game WHERE (awayteamscore <> hometeamscore) IS NOT TRUE
),
events (report, subject_id, subject_name) AS (
    SELECT 'top_teams_by_wins', NULL::BIGINT, team FROM credited WHERE gametype = 'R'
    UNION ALL
    SELECT 'stolen_base_leaders', runnerid, runnerfullname
    FROM actions JOIN game USING (gamepk) WHERE steal AND gametype = 'R'
    UNION ALL
    SELECT 'extra_bases_taken', runnerid, runnerfullname FROM actions WHERE attempt AND NOT is_out
    UNION ALL
    SELECT 'aggressive_runners', runnerid, runnerfullname FROM actions WHERE aggressive
    UNION ALL
    SELECT 'comeback_wins', battingteamid, teamname
    FROM linescore JOIN winners USING (gamepk, half)
    WHERE battingteam_score_diff < 0
    GROUP BY gamepk, battingteamid, teamname
),
totals AS (
    SELECT *, count(*) AS total FROM events GROUP BY ALL
)
SELECT *,
    rank() OVER (PARTITION BY report ORDER BY total DESC) AS rank,
    count(*) OVER (PARTITION BY report, total) > 1 AS is_tied
FROM totals
