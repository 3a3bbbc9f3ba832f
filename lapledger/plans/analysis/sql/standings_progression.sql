-- uses: counted_results
WITH totals AS (
    SELECT series, season, held.round, driver_number, bool_or(scored.round = held.round) AS raced,
        sum(points)::DECIMAL(18, 2) AS points
    FROM (SELECT DISTINCT series, season, round FROM counted_results) held
    JOIN counted_results scored USING (series, season)
    WHERE scored.round <= held.round
    GROUP BY ALL
)
SELECT *, (rank() OVER (race ORDER BY points DESC))::INTEGER AS standing,
    (max(points) OVER race - points)::DECIMAL(18, 2) AS behind
FROM totals WINDOW race AS (PARTITION BY series, season, round)
