SELECT code_bss, year(sampled_at)::INT AS year, count(*) AS samples, count(*) FILTER (result > 50) AS samples_over_50,
       min(result) AS min_result, max(result) AS max_result, avg(result) AS mean_result,
       CASE WHEN max(result) >= 100 THEN 'Mauvais' WHEN max(result) >= 50 THEN 'Médiocre'
            WHEN max(result) >= 20 THEN 'Moyen' WHEN max(result) >= 10 THEN 'Bon' ELSE 'Très bon' END AS quality_class
FROM (SELECT DISTINCT code_bss, sampled_at, result FROM {{regional_nitrates}} WHERE result IS NOT NULL)
GROUP BY ALL
