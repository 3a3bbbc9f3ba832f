-- uses: timed_stops
SELECT circuit_id, season, circuit_name, count(DISTINCT (series, round)) AS n_races, count(*) AS n_stops,
    median(ms) / 1000 AS median_seconds, lag(season) OVER seasons AS previous_season,
    (median(ms) - lag(median(ms)) OVER seasons) / 1000 AS change_seconds
FROM timed_stops JOIN race_calendar USING (series, season, round) JOIN circuits USING (circuit_id)
GROUP BY circuit_id, season, circuit_name
WINDOW seasons AS (PARTITION BY circuit_id ORDER BY season)
