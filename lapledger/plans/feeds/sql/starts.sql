-- Per race and driver, the merged row that stands highest in the classification.
-- uses: numbered_summaries, timed_results
SELECT * FROM numbered_summaries JOIN timed_results USING (series, season, round, driver_number)
QUALIFY row_number() OVER (PARTITION BY series, season, round, driver_id ORDER BY row_idx) = 1
