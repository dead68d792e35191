SELECT code AS site_code, site_name, nature AS site_type, longitude_wgs84 AS longitude, latitude_wgs84 AS latitude,
       period,
       'Surface ' || IF(nature = 'SABLEUX', 'moyenne', 'maximale')
           || ' interannuelle (mai septembre - 3_inv)' AS series,
       IF(nature = 'SABLEUX', mean_ha, max_ha) AS result, 'ha' AS unit
FROM {{algae_interannual_means}} JOIN monitoring_sites USING (site_id)
WHERE season = 'mai septembre' AND surveys = 3 AND year = 2019 AND nature IN ('SABLEUX', 'VASIERES')
