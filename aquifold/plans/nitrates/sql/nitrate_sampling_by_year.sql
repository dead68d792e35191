SELECT year(sampled_at)::INT AS year, count(DISTINCT sampled_at) AS sampling_times,
       count(DISTINCT (code_bss, sampled_at)) AS samples, count(DISTINCT code_bss) AS stations,
       count(DISTINCT commune) AS communes
FROM {{regional_nitrates}}
GROUP BY ALL
