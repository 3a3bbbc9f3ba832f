-- uses: combined_log
SELECT source, url, count(*) AS n_fetches, count(DISTINCT content) FILTER (status = 200) AS n_versions,
    last(id ORDER BY fetched_at, id) FILTER (status = 200) AS current_id,
    max(fetched_at) FILTER (status = 200) AS current_at,
    last(length(content) ORDER BY fetched_at, id) FILTER (status = 200) AS n_chars,
    last(status ORDER BY fetched_at, id) AS last_status
FROM combined_log GROUP BY source, url
