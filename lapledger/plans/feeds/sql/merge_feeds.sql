-- uses: numbered_summaries, timed_results
SELECT series, season, round, driver_id, row_idx, driver_number, n_pitstops, median_ms / 1000 AS median_pit_seconds,
    "position", place, grid_place, constructor, laps, finish_kind, finish_ms / 1000 AS finish_seconds, finish_status,
    points
FROM numbered_summaries JOIN timed_results USING (series, season, round, driver_number)
