SELECT site_code, parameter_code, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year)::INT AS years
FROM (SELECT *, year - dense_rank() OVER (PARTITION BY site_code, parameter_code ORDER BY year) AS run
      FROM {{water_measurements}})
GROUP BY site_code, parameter_code, run
