SELECT code_bss, year(date_mesure)::INT AS year, month(date_mesure)::INT AS month,
       min(measured_at) AS first_measured_at, avg(level) AS mean_level, avg(depth) AS mean_depth,
       libelle AS site_label, commune, altitude, mode_gisement AS aquifer_type, masse_eau AS water_body,
       longitude_wgs84 AS longitude, latitude_wgs84 AS latitude
FROM {{timed_readings}} JOIN monitoring_sites ON code = code_bss
GROUP BY ALL
