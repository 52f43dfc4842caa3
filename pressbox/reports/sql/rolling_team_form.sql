WITH scored AS (
    SELECT *, year(officialdate)::INT AS season
    FROM game
    WHERE gametype = 'R' AND officialdate IS NOT NULL AND awayteamid <> hometeamid
        AND awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL
),
sides AS (
    SELECT *, false AS at_home, awayteamid AS teamid, awayteamscore AS own, hometeamscore AS other
    FROM scored
    UNION ALL
    SELECT *, true, hometeamid, hometeamscore, awayteamscore
    FROM scored
)
SELECT gamepk, teamid, season,
    row_number() OVER schedule AS game_no,
    count(*) OVER recent AS prior_games,
    count(*) FILTER (own > other) OVER recent AS prior_wins,
    coalesce(sum(own::BIGINT - other) OVER recent, 0)::BIGINT AS prior_margin,
    (officialdate - lag(officialdate) OVER schedule)::INT AS rest_days
FROM sides
WINDOW schedule AS (PARTITION BY season, teamid ORDER BY officialdate, gamedate NULLS LAST, gamepk),
    recent AS (schedule ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
