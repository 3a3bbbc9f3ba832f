-- uses: numbered_summaries, timed_results
WITH drivers AS (
    SELECT series, season, round, driver_number, list(driver_id ORDER BY driver_id) AS ids
    FROM numbered_summaries GROUP BY ALL
), results AS (SELECT series, season, round, driver_number, count(*) AS n FROM timed_results GROUP BY ALL)
SELECT series, season, round, driver_number, coalesce(len(ids), 0) AS n_drivers, coalesce(n, 0) AS n_results,
    coalesce(ids, []) AS driver_ids, n_drivers * n_results AS n_merged
FROM drivers FULL JOIN results USING (series, season, round, driver_number)
WHERE driver_number IS NOT NULL AND (n_drivers > 1 OR n_results > 1)
