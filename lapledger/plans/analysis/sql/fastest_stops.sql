-- uses: timed_stops
SELECT circuit_id, season,
    (row_number() OVER (PARTITION BY circuit_id, season ORDER BY ms, stop_id))::INTEGER AS stop_rank,
    circuit_name, stop_id, series, round, driver_id, ms / 1000 AS seconds
FROM timed_stops JOIN race_calendar USING (series, season, round) JOIN circuits USING (circuit_id)
WHERE ms > 0
QUALIFY stop_rank <= 3
