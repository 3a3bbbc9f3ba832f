-- uses: match_driver_names, upsert_driver_numbers
WITH seen AS (
    SELECT series, season, driver_id, round,
        TRY_CAST(regexp_extract(car_no, '^ *(\d{1,9})(\.0*)? *$', 1) AS INTEGER) AS raced_number
    FROM result_rows JOIN match_driver_names USING (series, driver)
    WHERE driver_id IS NOT NULL AND raced_number IS NOT NULL
), usual AS (
    SELECT series, season, driver_id, raced_number, count(DISTINCT round) AS n_support
    FROM seen GROUP BY series, season, driver_id, raced_number
    QUALIFY row_number() OVER (PARTITION BY series, season, driver_id ORDER BY n_support DESC, raced_number) = 1
), raced AS (SELECT series, season, driver_id, count(DISTINCT round) AS n_rounds FROM seen GROUP BY ALL)
SELECT u.series, u.season, u.driver_id, coalesce(o.driver_number, listing.driver_number) AS expected_number,
    raced_number, n_support, n_rounds
FROM usual u
JOIN raced USING (series, season, driver_id)
LEFT JOIN upsert_driver_numbers listing USING (series, driver_id)
LEFT JOIN number_overrides o ON o.series = u.series AND o.driver_id = u.driver_id AND from_season <= u.season
QUALIFY row_number() OVER (PARTITION BY u.series, u.season, u.driver_id ORDER BY from_season DESC, rule_id DESC) = 1
    AND n_support > n_rounds / 2 AND expected_number IS DISTINCT FROM raced_number
