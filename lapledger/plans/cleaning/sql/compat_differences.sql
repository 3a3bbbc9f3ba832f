-- uses: timed_results, clean_classifications_compat
WITH compared AS (
    SELECT series, season, round,
        corrected.points IS DISTINCT FROM legacy.points AS points_differ,
        finish_ms / 1000 IS DISTINCT FROM legacy.finish_seconds AS times_differ,
        corrected.finish_status IS DISTINCT FROM legacy.finish_status AS statuses_differ,
        abs(finish_ms - round(legacy.finish_seconds * 1000)) / 1000 AS shift
    FROM timed_results corrected JOIN clean_classifications_compat legacy USING (result_id)
)
SELECT series, season, count(*) AS n_rows,
    count(*) FILTER (points_differ) AS n_points,
    count(*) FILTER (times_differ) AS n_times,
    count(*) FILTER (statuses_differ) AS n_statuses,
    count(DISTINCT round) FILTER (points_differ OR times_differ OR statuses_differ) AS n_races,
    max(shift) AS max_shift_seconds
FROM compared GROUP BY series, season
