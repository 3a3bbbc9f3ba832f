-- uses: timed_results
WITH described AS (
    SELECT *, laps / nullif(max(laps) OVER (PARTITION BY series, season, round), 0) AS distance,
        translate(trim(regexp_split_to_array(finish_status, '[0-9\[(:]')[1], ' '),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS words
    FROM timed_results
)
SELECT season, IF(words = '', 'unknown', words) AS cause, count(*) AS n_cars,
    count(*) / sum(count(*)) OVER (PARTITION BY season) AS share, avg(distance) AS mean_distance
FROM described WHERE "position" LIKE 'Ret%' AND finish_kind = 'status'
GROUP BY season, cause
