-- Each driver's stops in a race, with their car number.
-- uses: timed_stops, effective_numbers
SELECT series, season, round, driver_id, driver_number, count(*) AS n_pitstops, median(ms) AS median_ms
FROM timed_stops JOIN effective_numbers USING (series, season, driver_id)
GROUP BY ALL
