SELECT year, count(*) AS row_count, count(DISTINCT [cd_prelevement]) AS samples,
       count(DISTINCT [cd_parametre]) AS parameters, count(DISTINCT [cd_rdd]) AS networks,
       count(DISTINCT [cd_site]) AS sites, count(DISTINCT cd_site) - count(DISTINCT code) AS unknown_sites,
       min(date_prelevement) AS first_date, max(date_prelevement) AS last_date
FROM {{lab_analyses_standardize}} LEFT JOIN monitoring_sites ON code = cd_site
GROUP BY year
