SELECT series, driver_id,
    TRY_CAST(regexp_extract(permanent_number, '^ *(\d{1,9})(\.0*)? *$', 1) AS INTEGER) AS driver_number,
    given_name, family_name, entry_id, listed_at
FROM driver_entries WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series, driver_id ORDER BY listed_at DESC, entry_id DESC) = 1
