SELECT site_code, parameter_code, year, count(*) AS measurements,
       list(result ORDER BY result)[(9 * count(*) + 9) // 10] AS q90,
       avg(result) AS mean_result, max(result) AS max_result
FROM {{water_measurements}}
GROUP BY ALL
