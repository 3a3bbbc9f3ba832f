-- Each stop once, with its duration in milliseconds.
WITH matches AS (
    SELECT DISTINCT *,
        regexp_extract(duration, '^(?:(\d{1,6}):)?(\d{2})\.(\d{3})', ['m', 's', 'f']) AS clock,
        regexp_extract(duration, '^ *([+-]?\d{1,9}(\.\d*)?) *$', 1) AS plain
    FROM pit_stops
)
SELECT * EXCLUDE (clock, plain),
    coalesce(
        coalesce(TRY_CAST(clock.m AS BIGINT), 0) * 60000 + TRY_CAST(clock.s || clock.f AS BIGINT),
        (TRY_CAST(plain AS DECIMAL(20, 3)) * 1000)::BIGINT
    ) AS ms
FROM matches
