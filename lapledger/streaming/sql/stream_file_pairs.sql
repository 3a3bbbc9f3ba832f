-- uses: file_catalog
WITH sources AS (
    SELECT source, series, season, round, max(file_name) FILTER (chosen) AS file_name, min(modified_at) AS landed_at
    FROM file_catalog JOIN data_files USING (path) WHERE season IS NOT NULL AND round IS NOT NULL GROUP BY ALL
)
SELECT series, season, round, api.file_name AS api_file, wiki.file_name AS wiki_file,
    CASE WHEN api.source IS NULL THEN 'awaiting_api' WHEN wiki.source IS NULL THEN 'awaiting_wiki'
         ELSE 'ready' END AS state,
    CASE WHEN state = 'ready' THEN greatest(api.landed_at, wiki.landed_at) END AS ready_at
FROM (FROM sources WHERE source = 'API') api
FULL JOIN (FROM sources WHERE source = 'WIKI') wiki USING (series, season, round)
