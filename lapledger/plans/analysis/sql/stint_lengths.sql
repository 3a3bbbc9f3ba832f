-- uses: starts
WITH ends AS (
    SELECT series, season, round, driver_id, lap AS last_lap, false AS is_final
    FROM starts JOIN pit_stops USING (series, season, round, driver_id) WHERE lap >= 1 AND lap < laps
    UNION
    SELECT series, season, round, driver_id, laps, true FROM starts WHERE laps >= 1
)
SELECT series, season, round, driver_id, (row_number() OVER car)::INTEGER AS stint_no,
    lag(last_lap, 1, 0) OVER car + 1 AS first_lap, last_lap, last_lap - first_lap + 1 AS n_laps, is_final
FROM ends WINDOW car AS (PARTITION BY series, season, round, driver_id ORDER BY last_lap)
