-- uses: upsert_driver_numbers
SELECT d.series, d.season, d.driver_id, listing.driver_number AS listed_number, rule_id,
    coalesce(o.driver_number, listing.driver_number) AS driver_number
FROM (SELECT DISTINCT series, season, driver_id FROM pit_stops WHERE driver_id IS NOT NULL) d
LEFT JOIN upsert_driver_numbers listing USING (series, driver_id)
LEFT JOIN number_overrides o ON o.series = d.series AND o.driver_id = d.driver_id AND from_season <= d.season
QUALIFY row_number() OVER (PARTITION BY d.series, d.season, d.driver_id ORDER BY from_season DESC, rule_id DESC) = 1
