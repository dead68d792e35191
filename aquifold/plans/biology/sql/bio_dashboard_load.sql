WITH networks AS (
    SELECT code, count(*) FILTER (list_contains(networks, '0000000052')) > 0 AS in_control_network
    FROM {{regional_river_stations}} GROUP BY code
)
SELECT * FROM (
    SELECT station_code, libelle AS site_label, longitude_wgs84 AS longitude, latitude_wgs84 AS latitude,
           in_control_network, territory_type, territory_code, territory_label, year, series, unit, result,
           IF(year < 2020, 1, 2) AS run
    FROM {{bio_status_series}}
    JOIN monitoring_sites ON code = station_code
    JOIN networks USING (code)
    JOIN {{linked_territories}} USING (code)
)
WHERE COLUMNS(*) IS NOT NULL
