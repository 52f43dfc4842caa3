WITH placed AS (
    SELECT *, arrived_at::DATE - unnest(range(7))::INT AS window_start FROM feed_files
)
SELECT window_start, feed, count(*) AS num_files, min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival
FROM placed
GROUP BY ALL
