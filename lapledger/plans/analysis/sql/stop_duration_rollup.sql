-- uses: timed_stops
SELECT CASE grouping(category, series, season) WHEN 0 THEN 'season' WHEN 1 THEN 'series' WHEN 3 THEN 'category'
            ELSE 'all' END AS level,
    category, series, season, count(*) AS n_stops, count(*) - count(ms) AS n_unreadable,
    avg(ms) / 1000 AS mean_seconds, median(ms) / 1000 AS median_seconds, quantile_cont(ms, 0.9) / 1000 AS p90_seconds
FROM (
    SELECT coalesce(category, 'unknown') AS category, series, season, ms
    FROM timed_stops LEFT JOIN championships USING (series)
)
GROUP BY ROLLUP (category, series, season)
HAVING count(*) > 0
