SELECT station_code, sample_date, index_code, parameter_label, support_label, unit, qualification_code, result,
       band.classe AS quality_class, band.borne_inf AS lower_bound, band.borne_sup AS upper_bound
FROM {{bio_results_located}}
JOIN (SELECT code, unnest(classes) AS band FROM code_lists WHERE liste = 'parametre') ON code = index_code
WHERE band.valide = 1 AND band.borne_inf <= result AND result < band.borne_sup
