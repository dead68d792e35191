SELECT DISTINCT code_bss,
       (SELECT site_id FROM monitoring_sites WHERE code = code_bss) AS site_id,
       strftime(sampled_at, '%Y%m%d')::INT AS date_id,
       code_bss || '_' || sampled_text AS sample_code,
       (SELECT ref_id FROM code_lists WHERE liste = 'rdd' AND code = network_code) AS network_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'milieu' AND code = '4') AS medium_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'support' AND code = '3') AS support_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'parametre' AND code = '1340') AS parameter_id,
       result,
       (SELECT ref_id FROM code_lists WHERE liste = 'remarque' AND code = remark_code) AS remark_id,
       loq
FROM {{regional_nitrates}}
WHERE result IS NOT NULL
