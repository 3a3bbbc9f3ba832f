-- uses: finish_cells
SELECT result_id, finish_kind, ms / 1000 AS seconds, laps_behind, finish_status FROM finish_cells
