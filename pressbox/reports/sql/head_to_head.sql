WITH scored AS (
    SELECT *, year(officialdate)::INT AS season
    FROM game
    WHERE officialdate IS NOT NULL AND awayteamid <> hometeamid
        AND awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL
),
sides AS (
    SELECT *, false AS at_home, awayteamid AS teamid, awayteamscore AS own, hometeamscore AS other
    FROM scored
    UNION ALL
    SELECT *, true, hometeamid, hometeamscore, awayteamscore
    FROM scored
)
SELECT teamid AS team_a, greatest(awayteamid, hometeamid) AS team_b, count(*) AS games,
    count(*) FILTER (own > other) AS a_wins,
    count(*) FILTER (own < other) AS b_wins,
    count(*) FILTER (own = other) AS ties,
    (sum(own) - sum(other))::BIGINT AS run_margin,
    last(gamepk ORDER BY officialdate, gamepk) AS last_gamepk,
    last(
        CASE WHEN own > other THEN teamid WHEN own < other THEN greatest(awayteamid, hometeamid) END
        ORDER BY officialdate, gamepk
    ) AS last_winner
FROM sides
WHERE teamid = least(awayteamid, hometeamid)
GROUP BY 1, 2
