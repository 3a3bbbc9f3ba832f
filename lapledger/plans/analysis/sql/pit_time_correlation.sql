-- uses: starts
SELECT series, season, count(*) AS n_pairs,
    count(*) FILTER ((a.median_ms - b.median_ms) * (a.place - b.place) > 0) AS n_concordant,
    count(*) FILTER ((a.median_ms - b.median_ms) * (a.place - b.place) < 0) AS n_discordant,
    (n_concordant - n_discordant) / n_pairs AS tau
FROM starts a JOIN starts b USING (series, season, round)
WHERE a.driver_id < b.driver_id AND a.median_ms + b.median_ms + a.place + b.place IS NOT NULL
GROUP BY series, season
