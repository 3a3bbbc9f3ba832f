-- uses: timed_results
WITH marked AS (
    SELECT *, EXISTS (
        FROM timed_results above
        WHERE above.series = own.series AND above.season = own.season AND above.round = own.round
            AND above.row_idx < own.row_idx AND above.timed_ms > own.timed_ms
    ) AS inverted
    FROM timed_results own
)
SELECT series, season, round, count(*) AS n_rows,
    count(*) FILTER ("position" = '1') AS n_winners,
    count(base_ms) > 0 AS has_base_time,
    count(*) - count(driver_number) AS n_unnumbered,
    count(driver_number) - count(DISTINCT driver_number) AS n_repeated,
    count(*) - count(points) AS n_bad_points,
    count(*) FILTER (inverted) AS n_inversions,
    n_winners = 1 AND has_base_time AND greatest(n_unnumbered, n_repeated, n_bad_points, n_inversions) = 0 AS passed
FROM marked GROUP BY series, season, round
