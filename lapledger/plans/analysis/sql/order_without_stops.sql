-- uses: starts, timed_stops
WITH lane_time AS (
    SELECT series, season, round, driver_id, sum(ms)::BIGINT AS pit_ms
    FROM timed_stops GROUP BY ALL HAVING count(*) = count(*) FILTER (ms > 0)
)
SELECT series, season, round, driver_id, pit_ms / 1000 AS pit_seconds, (finish_ms - pit_ms) / 1000 AS net_seconds,
    (rank() OVER (race ORDER BY finish_ms))::INTEGER AS finish_rank,
    (rank() OVER (race ORDER BY finish_ms - pit_ms))::INTEGER AS net_rank,
    net_rank - finish_rank AS gained
FROM starts JOIN lane_time USING (series, season, round, driver_id)
WHERE timed_ms IS NOT NULL
WINDOW race AS (PARTITION BY series, season, round)
