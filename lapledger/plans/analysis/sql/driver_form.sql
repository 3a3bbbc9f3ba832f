-- uses: starts
SELECT series, season, round, driver_id, (count(*) OVER history)::INTEGER AS n_previous,
    avg(points) OVER history AS mean_points, avg(place) OVER history AS mean_place,
    avg(median_ms / 1000) OVER history AS mean_pit_seconds,
    (count(*) FILTER ("position" LIKE 'Ret%') OVER history)::INTEGER AS n_retired
FROM starts
WINDOW history AS (PARTITION BY series, driver_id ORDER BY season, round ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
