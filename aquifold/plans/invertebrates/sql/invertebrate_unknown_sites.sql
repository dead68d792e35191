SELECT site_code, count(*) FILTER (family = 'indices') AS index_records,
       count(*) FILTER (family = 'pressions') AS pressure_records, site_code || ' - INCONNU' AS report_line
FROM {{invertebrate_records}}
WHERE site_code IS NOT NULL AND site_code NOT IN (SELECT code FROM monitoring_sites)
GROUP BY site_code
