-- uses: timed_results
WITH pieces AS (
    SELECT result_id, series, season, round, time_retired AS cell,
        regexp_replace(coalesce(nullif(points, ''), '0'), ' \d| \[ p \]$', '', 'g') AS without_notes,
        replace(trim(without_notes, ' '), '.', '') AS digits,
        regexp_extract(cell, '^(\d{1,2})?:?(\d{1,2}):(\d{2})\.(\d{3})', ['h', 'm', 's', 'f']) AS clock,
        replace(trim(cell, '+'), ' ', '') AS reduced,
        string_split(reduced, ':') AS fields
    FROM result_rows
), readings AS (
    SELECT *,
        coalesce(TRY_CAST(clock.h AS BIGINT), 0) * 3600000 + TRY_CAST(clock.m AS BIGINT) * 60000
            + TRY_CAST(clock.s AS BIGINT) * 1000 + TRY_CAST(clock.f AS BIGINT) AS clock_ms,
        clock_ms IS NULL AND (contains(cell, 'lap') OR contains(cell, '+') AND len(fields) > 2) AS lapped,
        clock_ms IS NULL AND NOT lapped AND contains(cell, '+') AS has_plus,
        CASE WHEN has_plus AND regexp_full_match(fields[-1][:3], '[+-]?\d{1,9}(\.\d*)?') THEN
            IF(len(fields) = 1, 0, TRY_CAST(regexp_extract(fields[1], '^ *(\d{1,9})(\.0*)? *$', 1) AS INTEGER))
                * 60000::BIGINT + (fields[-1][:3]::DECIMAL(20, 3) * 1000)::BIGINT
        END AS gap_ms
    FROM pieces
), timed AS (
    SELECT own.*, coalesce(own.clock_ms, leader.clock_ms + own.gap_ms) AS ms
    FROM readings own
    JOIN timed_results USING (result_id)
    LEFT JOIN readings leader ON leader.result_id = timed_results.leader_id
)
SELECT result_id,
    CASE WHEN regexp_full_match(digits, '\d{1,9}') THEN digits::INTEGER END AS points,
    IF(lapped, max(ms) OVER (PARTITION BY series, season, round), ms) / 1000 AS finish_seconds,
    CASE WHEN has_plus AND gap_ms IS NULL THEN reduced
         WHEN clock_ms IS NULL AND NOT lapped AND NOT has_plus THEN nullif(cell, '') END AS finish_status
FROM timed
