-- uses: starts
WITH excesses AS (
    SELECT *, median_ms - median(median_ms) OVER (PARTITION BY series, season, round) AS excess_ms
    FROM starts WHERE median_ms IS NOT NULL
)
SELECT series, season, constructor, count(*) AS n_starts, sum(n_pitstops)::BIGINT AS n_pitstops,
    median(excess_ms) / 1000 AS median_excess,
    (rank() OVER (PARTITION BY series, season ORDER BY median(excess_ms)))::INTEGER AS pit_rank
FROM excesses WHERE constructor IS NOT NULL
GROUP BY series, season, constructor
