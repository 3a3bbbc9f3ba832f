-- uses: starts
SELECT season, n_pitstops, count(*) AS n_starts, count(place) AS n_placed, count(*) FILTER (place = 1) AS n_wins,
    avg(place) AS mean_place, avg(points) AS mean_points, avg(grid_place - place) AS mean_gain
FROM starts GROUP BY ALL
