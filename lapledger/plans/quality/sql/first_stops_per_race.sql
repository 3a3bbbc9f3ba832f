SELECT stop_id, series, season, round, driver_id,
    (row_number() OVER (race ORDER BY stopped_at NULLS LAST, stop_id))::INTEGER AS stop_rank,
    greatest(count(*) OVER race - 100, 0) AS n_cut
FROM (SELECT DISTINCT * FROM pit_stops)
WINDOW race AS (PARTITION BY series, season, round)
QUALIFY stop_rank <= 100
