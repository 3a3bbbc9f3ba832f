-- uses: starts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series, driver_id ORDER BY season, round) AS start_no FROM starts
), scoring AS (
    SELECT *, start_no - row_number() OVER (PARTITION BY series, driver_id ORDER BY start_no) AS island
    FROM numbered WHERE points > 0
)
SELECT series, driver_id, count(*) OVER (PARTITION BY series, driver_id) AS n_streaks, count(*) AS n_starts,
    arg_min(season, start_no) AS first_season, arg_min(round, start_no) AS first_round,
    arg_max(season, start_no) AS last_season, arg_max(round, start_no) AS last_round,
    sum(points)::DECIMAL(18, 2) AS points
FROM scoring GROUP BY series, driver_id, island
QUALIFY row_number() OVER (PARTITION BY series, driver_id ORDER BY count(*) DESC, min(start_no)) = 1
