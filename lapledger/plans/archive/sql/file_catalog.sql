WITH named AS (
    SELECT path, IF(parts[4] LIKE 'API%', 'API', 'WIKI') AS source, parts[2] AS series,
        CASE WHEN regexp_full_match(parts[3], '\d{4}') THEN parts[3]::INTEGER END AS season,
        TRY_CAST(regexp_extract(split_part(parts[4], '_', 2), '^\d{1,9}$') AS INTEGER) AS round,
        parts[4] AS file_name
    FROM (SELECT path, string_split(path, '/') AS parts FROM data_files)
    WHERE len(parts) = 4 AND parts[1] = 'data' AND NOT list_contains(parts, '')
        AND (parts[4] LIKE 'API%' OR parts[4] LIKE 'WIKI%')
)
SELECT *, season IS NOT NULL AND round IS NOT NULL
    AND file_name = max(file_name) OVER (PARTITION BY source, series, season, round) AS chosen
FROM named
