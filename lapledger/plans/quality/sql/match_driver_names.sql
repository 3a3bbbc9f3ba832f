-- uses: upsert_driver_numbers
WITH typed AS (
    SELECT series, driver, regexp_replace(lower(strip_accents(driver)), '[^a-z]', '', 'g') AS form, count(*) AS n_rows
    FROM result_rows WHERE driver <> '' GROUP BY ALL
), listed AS (
    SELECT series, driver_id,
        regexp_replace(lower(strip_accents(concat(given_name, family_name))), '[^a-z]', '', 'g') AS form
    FROM upsert_driver_numbers
), nearest AS (
    SELECT series, driver, driver_id, levenshtein(typed.form, listed.form)::INTEGER AS distance
    FROM typed JOIN listed USING (series)
    WHERE typed.form <> '' AND listed.form <> '' AND distance <= 2
    QUALIFY row_number() OVER (PARTITION BY series, driver ORDER BY distance, driver_id) = 1
)
SELECT series, driver, n_rows, driver_id, distance FROM typed LEFT JOIN nearest USING (series, driver)
