SELECT code_bss, sampled_at::DATE AS day, count(*) AS samples, avg(result) AS concentration
FROM (SELECT DISTINCT code_bss, sampled_at, result FROM {{regional_nitrates}} WHERE result IS NOT NULL)
GROUP BY ALL
