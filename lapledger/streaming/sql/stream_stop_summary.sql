-- uses: timed_stops
SELECT series, season, round, driver_id, count(*) AS n_pitstops, median(ms) / 1000 AS median_pit_seconds,
    max(stopped_at) AS last_stopped_at
FROM timed_stops WHERE driver_id IS NOT NULL GROUP BY ALL
