-- uses: timed_results
SELECT series, season, round, row_idx, "position", driver_number, laps, points, finish_kind,
    finish_ms / 1000 AS finish_seconds, finish_status
FROM timed_results
