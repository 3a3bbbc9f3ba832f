-- uses: file_catalog
SELECT series, season, round, source, file_name FROM file_catalog WHERE chosen
QUALIFY count(*) OVER (PARTITION BY series, season, round) = 1
