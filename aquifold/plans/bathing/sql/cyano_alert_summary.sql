SELECT year(plv_date)::INT AS year, count(DISTINCT site_code) AS sites, count(DISTINCT code) AS known_sites,
       count(DISTINCT sample_code) AS samples, max(plv_date) AS last_date, count(*) FILTER (detected) AS detections,
       count(DISTINCT site_code) FILTER (detected) AS sites_with_detection,
       count(*) FILTER (alert1) AS alert1_rows, count(*) FILTER (alert2) AS alert2_rows
FROM {{judged_samples}} LEFT JOIN monitoring_sites ON code = site_code
GROUP BY ALL
