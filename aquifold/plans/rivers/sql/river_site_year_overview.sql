WITH chemistry AS (SELECT site_code, year, q90 FROM {{quality_annual_q90}} WHERE parameter_code = '1340'),
biology AS (SELECT DISTINCT station_code AS site_code, year, overall_class FROM {{bio_annual_status}}),
fish AS (
    SELECT station_code AS site_code, year, avg(score) AS fish_score
    FROM (SELECT DISTINCT ope_id, station_code, year, score FROM {{fish_index_classes}} WHERE station_code IS NOT NULL)
    GROUP BY ALL
)
SELECT site_code, year, libelle AS site_label, q90 AS nitrate_q90, overall_class, fish_score
FROM (FROM chemistry FULL JOIN biology USING (site_code, year) FULL JOIN fish USING (site_code, year))
LEFT JOIN monitoring_sites ON code = site_code
