WITH stops AS (SELECT series, season, round, count(DISTINCT stop_id) AS n FROM pit_stops GROUP BY ALL),
results AS (SELECT series, season, round, count(*) AS n FROM result_rows GROUP BY ALL)
SELECT series, season, round, race_id IS NOT NULL AS scheduled, race_name,
    coalesce(stops.n, 0) AS n_stops, coalesce(results.n, 0) AS n_results,
    CASE WHEN stops.n > 0 AND results.n > 0 THEN 'paired' WHEN stops.n > 0 THEN 'stops_only'
         WHEN results.n > 0 THEN 'results_only' ELSE 'neither' END AS state
FROM race_calendar FULL JOIN stops USING (series, season, round) FULL JOIN results USING (series, season, round)
