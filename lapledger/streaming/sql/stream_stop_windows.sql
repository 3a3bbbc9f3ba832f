-- uses: timed_stops
WITH windowed AS (
    SELECT series, ms, time_bucket(INTERVAL 5 MINUTE, stopped_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM timed_stops WHERE received_at <= stopped_at + INTERVAL 1 HOUR
)
SELECT series, window_start, count(*) AS n_stops, count(*) - count(ms) AS n_unreadable,
    min(ms) / 1000 AS min_seconds, max(ms) / 1000 AS max_seconds
FROM windowed GROUP BY series, window_start
