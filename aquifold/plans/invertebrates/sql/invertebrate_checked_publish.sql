WITH deliveries AS (
    SELECT DISTINCT folder, period_start
    FROM delivery_files WHERE family IN ('indices', 'pressions') AND NOT starts_with(file_name, '~')
),
audits AS (
    SELECT folder, period_start, count(*) FILTER (family = 'indices') AS index_records,
           count(*) FILTER (family = 'pressions') AS pressure_records, count(DISTINCT site_code) AS sites,
           count(DISTINCT site_code) FILTER (code IS NULL) AS unknown_sites,
           count(family) FILTER (site_code IS NULL OR sample_date IS NULL) AS bad_records,
           min(sample_date) AS first_date, max(sample_date) AS last_date
    FROM deliveries
    LEFT JOIN {{invertebrate_records}} USING (folder, period_start)
    LEFT JOIN monitoring_sites ON code = site_code
    GROUP BY ALL
)
SELECT *, index_records + pressure_records > 0 AND unknown_sites = 0 AND bad_records = 0 AS published,
       IF(published, index_records + pressure_records, 0) AS stored_records
FROM audits
