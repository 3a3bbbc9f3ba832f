-- uses: timed_stops
WITH centred AS (
    SELECT *, median(ms) OVER (PARTITION BY series, season, round) AS centre FROM timed_stops WHERE ms IS NOT NULL
), spread AS (
    SELECT *, median(abs(ms - centre)) OVER (PARTITION BY series, season, round) AS deviation FROM centred
)
SELECT stop_id, series, season, round, driver_id, ms / 1000 AS seconds, centre / 1000 AS race_median,
    deviation / 1000 AS race_mad, IF(ms > centre, 'slow', 'fast') AS direction
FROM spread WHERE deviation > 0 AND abs(ms - centre) > 5 * deviation
