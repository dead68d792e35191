SELECT concat('"', replace(site_code, '"', '""'), '";', '"' || replace(libelle, '"', '""') || '"', ';"',
              replace(parameter_code, '"', '""'), '";', year, ';', measurements, ';',
              replace(printf('%.15g', q90), '.', ',')) AS line
FROM {{quality_annual_q90}} LEFT JOIN monitoring_sites ON code = site_code
