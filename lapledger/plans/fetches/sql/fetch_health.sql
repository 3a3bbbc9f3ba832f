-- uses: combined_log
WITH waits AS (
    SELECT *, CASE WHEN status IS DISTINCT FROM 200 THEN (
        SELECT min(epoch_us(retry.fetched_at)) FROM combined_log retry
        WHERE retry.source = own.source AND retry.url = own.url AND retry.status = 200
            AND (retry.fetched_at, retry.id) > (own.fetched_at, own.id)
    ) - epoch_us(fetched_at) END AS wait
    FROM combined_log own
)
SELECT source, date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS month, count(*) AS n_requests,
    count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed, count(*) FILTER (status = 429) AS n_limited,
    count(wait) AS n_recovered, median(wait) / 1000000 AS median_wait_seconds
FROM waits GROUP BY ALL
