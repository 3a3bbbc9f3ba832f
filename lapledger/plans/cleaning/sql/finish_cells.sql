-- The kind of each finish cell, and the milliseconds that it states.
WITH matches AS (
    SELECT result_id, time_retired,
        regexp_extract(time_retired, '^(?:(\d{1,2}):)?(\d{1,2}):(\d{2}\.\d{3})', ['h', 'm', 's']) AS clock,
        regexp_extract(time_retired, '(?i)^\+?\s*(\d{1,6})\s*laps?\b', 1) AS behind,
        regexp_extract(time_retired, '^\+\s*(?:(?:(\d{1,6}):)?(\d{1,6}):)?(\d{1,6}(?:\.\d+)?)(?:\s|s\b|\[|$)',
                       ['h', 'm', 's']) AS gap
    FROM result_rows
), kinds AS (
    SELECT *, CASE WHEN clock.s <> '' THEN clock WHEN behind = '' AND gap.s <> '' THEN gap END AS parts,
        CASE WHEN clock.s <> '' THEN 'absolute' WHEN behind <> '' THEN 'lapped' WHEN gap.s <> '' THEN 'gap'
             WHEN time_retired <> '' THEN 'status' END AS finish_kind
    FROM matches
)
SELECT result_id, finish_kind,
    coalesce(TRY_CAST(parts.h AS BIGINT), 0) * 3600000 + coalesce(TRY_CAST(parts.m AS BIGINT), 0) * 60000
        + (parts.s::DECIMAL(20, 3) * 1000)::BIGINT AS ms,
    TRY_CAST(behind AS INTEGER) AS laps_behind,
    CASE WHEN finish_kind = 'status' THEN time_retired END AS finish_status
FROM kinds
