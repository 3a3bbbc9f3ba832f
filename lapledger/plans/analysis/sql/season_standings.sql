-- uses: counted_results
SELECT *, (rank() OVER (PARTITION BY series, season ORDER BY points DESC, wins DESC, podiums DESC))::INTEGER AS standing
FROM (
    SELECT series, season, driver_number, count(*) AS n_races, sum(points)::DECIMAL(18, 2) AS points,
        count(*) FILTER (place = 1) AS wins, count(*) FILTER (place IN (1, 2, 3)) AS podiums, min(place) AS best_place
    FROM counted_results GROUP BY ALL
)
