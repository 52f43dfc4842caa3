WITH scored AS (
    SELECT *,
        coalesce(sum(runs) OVER (
            PARTITION BY gamepk, half ORDER BY inning, half
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0)::BIGINT AS expected_score,
        2 * expected_score - coalesce(sum(runs) OVER (
            PARTITION BY gamepk ORDER BY inning, half
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0)::BIGINT AS expected_diff
    FROM linescore
    WHERE half IN (0, 1)
)
SELECT gamepk, inning, half, battingteam_score, battingteam_score_diff, expected_score, expected_diff
FROM scored
WHERE battingteam_score IS DISTINCT FROM expected_score
    OR battingteam_score_diff IS DISTINCT FROM expected_diff
