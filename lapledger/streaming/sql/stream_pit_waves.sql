WITH pauses AS (
    SELECT *, epoch_us(stopped_at) - lag(epoch_us(stopped_at)) OVER race > 30000000 AS after_pause
    FROM (SELECT DISTINCT * FROM pit_stops WHERE stopped_at IS NOT NULL)
    WINDOW race AS (PARTITION BY series, season, round ORDER BY stopped_at)
), sessions AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY series, season, round ORDER BY stopped_at) AS session_no
    FROM pauses
)
SELECT series, season, round, min(stopped_at) AS first_at, max(stopped_at) AS last_at, count(*) AS n_stops,
    count(DISTINCT driver_id) AS n_drivers
FROM sessions GROUP BY series, season, round, session_no HAVING n_stops >= 5
