SELECT month, count(DISTINCT year)::INT AS years, sum(area_ha) AS total_ha, total_ha / years AS mean_ha_per_year
FROM {{algae_months}}
GROUP BY month
