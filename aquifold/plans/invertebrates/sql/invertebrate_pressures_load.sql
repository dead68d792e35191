SELECT operation_code, site_code, s.libelle AS site_label, sample_date, pressure_code, groupe AS pressure_type,
       c.libelle AS series, result
FROM {{pressure_probabilities}}
JOIN monitoring_sites s ON s.code = site_code AND s.libelle IS NOT NULL
LEFT JOIN code_lists c ON liste = 'pression' AND c.code = pressure_code
