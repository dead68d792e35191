SELECT DISTINCT cd_site AS site_code, cd_parametre AS parameter_code, date_prelevement AS day,
       year(date_prelevement)::INT AS year, cd_prelevement AS sample_code, resultat AS result
FROM lab_analyses
WHERE cd_support = '3' AND cd_site IS NOT NULL AND cd_parametre IS NOT NULL
  AND date_prelevement IS NOT NULL AND resultat IS NOT NULL
