-- uses: starts
SELECT series, season, constructor, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS n_races,
    count(*) FILTER (a.row_idx < b.row_idx) AS a_ahead, count(*) FILTER (a.row_idx > b.row_idx) AS b_ahead,
    count(*) FILTER (a.median_ms < b.median_ms) AS a_quicker, count(*) FILTER (a.median_ms > b.median_ms) AS b_quicker
FROM starts a JOIN starts b USING (series, season, round, constructor)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
