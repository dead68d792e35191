SELECT ligne_id, year(date_prelevement)::INT AS year, date_prelevement,
       coalesce(cd_prelevement, strftime(date_prelevement, '%Y%mm%dd') || cd_site) AS cd_prelevement,
       resultat, rq_analyse,
       coalesce(lq_analyse, IF(rq_analyse IS NULL, NULL, IF(rq_analyse = 1, 0, resultat))) AS lq_analyse,
       cd_parametre, nom_parametre, coalesce(cd_rdd, '0000000000') AS cd_rdd, nom_reseau, cd_site, lb_station,
       cd_support, lb_support, cd_milieu, cd_fraction, cd_unite
FROM lab_analyses
WHERE ligne_id IN (SELECT first_line FROM {{analysis_copies}})
