SELECT site_code, libelle AS site_label, longitude_wgs84 AS longitude, latitude_wgs84 AS latitude,
       sample_date, series, result
FROM (
    SELECT site_code, sample_date, series, result FROM {{index_records}}
    UNION SELECT site_code, sample_date, series, result FROM {{invertebrate_pressures_load}}
)
JOIN monitoring_sites ON code = site_code
WHERE libelle IS NOT NULL AND longitude_wgs84 IS NOT NULL
