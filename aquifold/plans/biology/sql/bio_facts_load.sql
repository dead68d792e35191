SELECT site_id, strftime(sample_date, '%Y%m%d')::INT AS date_id, station_code || date_id AS sample_code,
       parameter_id, result,
       (SELECT ref_id FROM code_lists WHERE liste = 'remarque' AND code = qualification_code) AS remark_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'support' AND code = support_code) AS support_id,
       0::BIGINT AS network_id, 3::BIGINT AS medium_id, 22::BIGINT AS fraction_id, 0::DOUBLE AS loq,
       IF(year(sample_date) >= 2020, 2, 1) AS run
FROM {{bio_results_located}}
WHERE result IS NOT NULL
