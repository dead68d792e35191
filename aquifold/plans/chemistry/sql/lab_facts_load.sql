SELECT ligne_id, (SELECT site_id FROM monitoring_sites WHERE code = cd_site) AS site_id,
       strftime(date_prelevement, '%Y%m%d')::INT AS date_id, cd_prelevement AS sample_code,
       (SELECT ref_id FROM code_lists WHERE liste = 'rdd' AND code = cd_rdd) AS network_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'milieu' AND code = cd_milieu) AS medium_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'support' AND code = cd_support) AS support_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'fraction' AND code = cd_fraction) AS fraction_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'parametre' AND code = cd_parametre) AS parameter_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'unite' AND code = cd_unite) AS unit_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'remarque' AND code = rq_analyse::VARCHAR) AS remark_id,
       resultat AS result, lq_analyse AS loq
FROM {{lab_analyses_standardize}}
