-- uses: timed_stops
WITH visits AS (
    SELECT *, epoch_us(stopped_at) AS enters, epoch_us(stopped_at) + ms * 1000 AS leaves
    FROM timed_stops WHERE stopped_at IS NOT NULL AND ms > 0
)
SELECT own.stop_id, series, season, round,
    count(*) FILTER (other.enters < own.leaves AND own.enters < other.leaves) - 1 AS n_overlaps,
    count(*) FILTER (other.enters <= own.enters AND own.enters < other.leaves) - 1 AS n_at_entry
FROM visits own JOIN visits other USING (series, season, round)
GROUP BY own.stop_id, series, season, round
