WITH daily AS (
    SELECT runnerid, officialdate, year(officialdate)::INT AS season, count(*) AS steals
    FROM runner_play JOIN game USING (gamepk)
    WHERE eventtype IN ('stolen_base_2b', 'stolen_base_3b', 'stolen_base_home')
        AND gametype = 'R' AND officialdate IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT *,
        (sum(steals) OVER (PARTITION BY season, runnerid ORDER BY officialdate))::BIGINT AS season_total
    FROM daily
)
SELECT *,
    max(season_total) OVER (PARTITION BY season ORDER BY officialdate) - season_total AS behind_leader,
    season_total >= 35
        AND lag(season_total, 1, 0) OVER (PARTITION BY season, runnerid ORDER BY officialdate) < 35
        AS reached_35
FROM totals
