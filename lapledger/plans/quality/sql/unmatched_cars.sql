-- uses: numbered_summaries, timed_results
SELECT *, IF(driver_number IS NULL, 'no_number', 'no_partner') AS reason FROM (
    SELECT series, season, round, 'stops' AS side, driver_id, NULL::INTEGER AS row_idx, driver_number
    FROM (FROM numbered_summaries SEMI JOIN timed_results USING (series, season, round))
    ANTI JOIN timed_results USING (series, season, round, driver_number)
    UNION ALL
    SELECT series, season, round, 'results', NULL, row_idx, driver_number
    FROM (FROM timed_results SEMI JOIN numbered_summaries USING (series, season, round))
    ANTI JOIN numbered_summaries USING (series, season, round, driver_number)
)
