SELECT family, count(*) AS row_count, count(DISTINCT [operation_code]) AS operations,
       count(DISTINCT [site_code]) AS sites,
       count(DISTINCT code) AS known_sites, count(DISTINCT site_code) - count(DISTINCT code) AS unknown_sites,
       count(*) - count(sample_date) AS missing_dates, min(sample_date) AS first_date, max(sample_date) AS last_date
FROM {{invertebrate_records}} LEFT JOIN monitoring_sites ON code = site_code
GROUP BY family
