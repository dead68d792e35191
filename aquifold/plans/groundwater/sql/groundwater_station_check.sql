SELECT code_bss,
       code_bss IN (SELECT code_bss FROM level_readings) AS has_readings,
       EXISTS (FROM {{level_stations}} a WHERE a.code_bss = k.code_bss) AS in_api,
       EXISTS (FROM {{level_stations}} a WHERE a.code_bss = k.code_bss AND bss_id IS NOT NULL) AS has_api_id,
       code_bss IN (SELECT code FROM monitoring_sites) AS in_register,
       EXISTS (FROM {{level_stations}} a JOIN monitoring_sites ON code = a.code_bss
               WHERE a.code_bss = k.code_bss
                 AND (abs(x - longitude_wgs84) > 0.0001 OR abs(y - latitude_wgs84) > 0.0001)) AS moved
FROM (SELECT code_bss FROM level_readings UNION SELECT code_bss FROM {{level_stations}}) k
WHERE code_bss IS NOT NULL
