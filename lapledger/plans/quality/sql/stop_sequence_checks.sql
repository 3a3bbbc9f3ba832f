SELECT series, season, round, driver_id, count(*) AS n_stops,
    count(*) FILTER (stop_no IS NULL OR stop_no < 1) AS n_unnumbered,
    coalesce(max(stop_no) FILTER (stop_no >= 1), 0) - count(DISTINCT stop_no) FILTER (stop_no >= 1) AS n_missing,
    count(*) FILTER (stop_no >= 1) - count(DISTINCT stop_no) FILTER (stop_no >= 1) AS n_doubled
FROM (SELECT DISTINCT * FROM pit_stops WHERE driver_id IS NOT NULL)
GROUP BY series, season, round, driver_id
HAVING n_unnumbered > 0 OR n_missing > 0 OR n_doubled > 0
