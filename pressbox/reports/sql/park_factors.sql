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
),
home AS (
    SELECT season, teamid, venueid, count(*) AS games, avg(own::BIGINT + other) AS runs
    FROM sides WHERE at_home AND venueid IS NOT NULL GROUP BY ALL
),
road AS (
    SELECT season, teamid, count(*) AS games, avg(own::BIGINT + other) AS runs
    FROM sides WHERE NOT at_home GROUP BY ALL
)
SELECT season, teamid, venueid, home.games AS home_games, coalesce(road.games, 0) AS road_games,
    home.runs AS home_runs_per_game, road.runs AS road_runs_per_game,
    home.runs / nullif(road.runs, 0) AS park_factor
FROM home LEFT JOIN road USING (season, teamid)
