WITH listings AS (
    SELECT series, driver_id, listed_at,
        TRY_CAST(regexp_extract(permanent_number, '^ *(\d{1,9})(\.0*)? *$', 1) AS INTEGER) AS driver_number
    FROM driver_entries WHERE driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, driver_id, listed_at ORDER BY entry_id DESC) = 1
), changes AS (
    SELECT * FROM listings WINDOW w AS (PARTITION BY series, driver_id ORDER BY listed_at)
    QUALIFY row_number() OVER w = 1 OR driver_number IS DISTINCT FROM lag(driver_number) OVER w
)
SELECT series, driver_id, (row_number() OVER w)::INTEGER AS version, driver_number,
    listed_at AS valid_from, lead(listed_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY series, driver_id ORDER BY listed_at)
