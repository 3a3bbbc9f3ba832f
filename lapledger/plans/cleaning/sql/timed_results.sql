-- Every result row, cleaned, with its race's base time and its own finish time in milliseconds.
-- uses: clean_result_cells, finish_cells
WITH cleaned AS (
    SELECT series, season, round, row_idx, nullif(constructor, '') AS constructor, c.*, finish_kind, finish_status, ms
    FROM result_rows JOIN clean_result_cells c USING (result_id) JOIN finish_cells USING (result_id)
), leaders AS (
    SELECT series, season, round, result_id AS leader_id, CASE WHEN finish_kind = 'absolute' THEN ms END AS base_ms
    FROM cleaned WHERE "position" = '1'
    QUALIFY row_number() OVER (PARTITION BY series, season, round ORDER BY row_idx) = 1
), timed AS (
    SELECT *, CASE finish_kind WHEN 'absolute' THEN ms WHEN 'gap' THEN base_ms + ms END AS timed_ms
    FROM cleaned LEFT JOIN leaders USING (series, season, round)
)
SELECT * EXCLUDE (ms),
    IF(finish_kind = 'lapped', max(timed_ms) OVER (PARTITION BY series, season, round), timed_ms) AS finish_ms
FROM timed
