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
records AS (
    SELECT season, teamid, count(*) AS games,
        count(*) FILTER (own > other) AS wins,
        count(*) FILTER (own < other) AS losses,
        count(*) FILTER (own = other) AS ties,
        count(*) FILTER (own > other AND at_home) AS home_wins,
        sum(own)::BIGINT AS runs_for, sum(other)::BIGINT AS runs_against
    FROM sides
    GROUP BY ALL
)
SELECT *, wins / nullif(wins + losses, 0) AS win_pct,
    rank() OVER (PARTITION BY season ORDER BY wins DESC) AS season_rank
FROM records
