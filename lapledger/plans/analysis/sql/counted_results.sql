-- The rows that count towards a championship: the first of each car number in a race.
-- uses: timed_results
SELECT series, season, round, driver_number, place, coalesce(points, 0) AS points
FROM timed_results WHERE driver_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series, season, round, driver_number ORDER BY row_idx) = 1
