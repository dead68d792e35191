SELECT code_bss, measured_at, level, depth, qualification, statut AS status, nom_producteur AS producer,
       libelle AS site_label, commune, altitude, masse_eau AS water_body
FROM {{timed_readings}} JOIN monitoring_sites ON code = code_bss
WHERE strftime(measured_at, '%Y-%m') = (SELECT strftime(max(measured_at), '%Y-%m') FROM {{timed_readings}})
