SELECT year(officialdate)::INT AS season, runnerid, count(*) AS plays,
    count(*) FILTER (is_risp) AS risp_plays,
    count(*) FILTER (is_risp AND endbase = 'HM' AND NOT is_out) AS risp_scored,
    count(*) FILTER (is_firsttothird AND NOT is_out) AS first_to_third_safe,
    count(*) FILTER (is_firsttothird AND is_out) AS first_to_third_out,
    count(*) FILTER (is_secondtohome AND NOT is_out) AS second_to_home_safe,
    count(*) FILTER (is_secondtohome AND is_out) AS second_to_home_out
FROM runner_play LEFT JOIN game USING (gamepk)
GROUP BY ALL
