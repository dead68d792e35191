WITH failures AS (
    SELECT 'site' AS dimension, station_code AS code FROM {{bio_results_located}} WHERE site_id IS NULL
    UNION ALL SELECT 'parameter', index_code FROM {{bio_results_located}} WHERE parameter_id IS NULL
    UNION ALL SELECT 'unit', unit_code FROM {{bio_results_located}} WHERE unit_id IS NULL
)
SELECT DISTINCT *, count(*) OVER (PARTITION BY dimension, code) AS row_count,
       count(*) OVER (PARTITION BY dimension) AS dimension_rows,
       (SELECT count(*) FROM {{bio_results_located}}) AS checked_rows
FROM failures
