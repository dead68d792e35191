WITH derived AS (
    SELECT site_code, plv_date AS sample_date, sample_code, unnest(['3084_nombre', 'toxine_presence']) AS series_code,
           unnest([round_even((100 - try_cast(colonies_pct AS DOUBLE)) / 100 * try_cast(cyano_cell_ml AS DOUBLE), 0),
                   detected::DOUBLE]) AS result
    FROM {{judged_samples}}
),
facts AS (
    FROM {{cyano_series_decode}}
    UNION ALL BY NAME SELECT *, IF(result IS NULL, '0', '1') AS remark_code FROM derived
)
SELECT site_code, (SELECT site_id FROM monitoring_sites WHERE code = site_code) AS site_id,
       strftime(sample_date, '%Y%m%d')::INT AS date_id, sample_code, series_code,
       (SELECT ref_id FROM code_lists WHERE liste = 'serie' AND code = series_code) AS series_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'parametre'
           AND code = IF(series_code = 'toxine_presence', '0', split_part(series_code, '_', 1))) AS parameter_id,
       result,
       (SELECT unite_id FROM code_lists WHERE liste = 'serie' AND code = series_code) AS unit_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'remarque' AND code = remark_code) AS remark_id,
       loq,
       (SELECT ref_id FROM code_lists WHERE liste = 'rdd' AND code = '0000000024') AS network_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'milieu' AND code = '3.2') AS medium_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'support' AND code = '11') AS support_id,
       (SELECT ref_id FROM code_lists WHERE liste = 'fraction' AND code = '23') AS fraction_id
FROM facts
