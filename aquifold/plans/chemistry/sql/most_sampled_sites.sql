SELECT site_code, count(DISTINCT (day, sample_code)) AS samples, rank() OVER (ORDER BY samples DESC)::INT AS site_rank
FROM {{water_measurements}}
WHERE parameter_code = '1335'
GROUP BY site_code
QUALIFY site_rank <= 10
