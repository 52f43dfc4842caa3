WITH margins AS (
    SELECT *, (sum(runs::BIGINT * (2 * half - 1)) OVER course)::BIGINT AS margin
    FROM linescore
    WHERE half IN (0, 1) AND runs IS NOT NULL
    WINDOW course AS (PARTITION BY gamepk ORDER BY inning, half)
),
steps AS (
    SELECT *, lag(margin, 1, 0) OVER course AS margin_before,
        lag(nullif(margin, 0) IGNORE NULLS) OVER course AS lead_before
    FROM margins
    WINDOW course AS (PARTITION BY gamepk ORDER BY inning, half)
)
SELECT gamepk, max(inning) AS last_inning, last(margin ORDER BY inning, half) AS final_margin,
    count(*) FILTER (sign(margin) * sign(lead_before) < 0) AS lead_changes,
    greatest(max(margin), 0) AS largest_home_lead, greatest(max(-margin), 0) AS largest_away_lead,
    last(half = 1 AND margin_before <= 0 AND margin > 0 ORDER BY inning, half) AS is_walk_off
FROM steps
GROUP BY gamepk
