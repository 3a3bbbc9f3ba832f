SELECT
    result_id,
    CASE WHEN regexp_matches(pos, '^DSQ\s\d') THEN 'DSQ'
         WHEN regexp_matches(pos, '\d+\s\d+') THEN regexp_extract(pos, '(\d+)\s\d+', 1)
         ELSE nullif(pos, '')
    END AS "position",
    TRY_CAST(regexp_extract("position", '^ *(\d{1,9})(\.0*)? *$', 1) AS INTEGER) AS place,
    CASE WHEN coalesce(points, '') = '' THEN 0::DECIMAL(6, 2)
         ELSE TRY_CAST(regexp_extract(points, '^\s*(\d+(?:\.\d+)?)', 1) AS DECIMAL(6, 2))
    END AS points,
    TRY_CAST(regexp_extract(car_no, '^ *(\d{1,9})(\.0*)? *$', 1) AS INTEGER) AS driver_number,
    TRY_CAST(regexp_extract(laps, '^ *(\d{1,9})(\.0*)? *$', 1) AS INTEGER) AS laps,
    TRY_CAST(regexp_extract(grid, '^ *(\d{1,9})(\.0*)? *$', 1) AS INTEGER) AS grid_place
FROM result_rows
