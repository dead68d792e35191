SELECT site_name, site_id, season, year, min(year) OVER series || '-' || year AS period,
       max(surveys) OVER series AS surveys,
       avg(coalesce(total_ha, 0)) OVER so_far AS total_ha,
       avg(coalesce(max_ha, 0)) OVER so_far AS max_ha,
       avg(coalesce(mean_ha, 0)) OVER so_far AS mean_ha
FROM {{algae_annual_load}}
WINDOW series AS (PARTITION BY site_name, site_id, season),
       so_far AS (PARTITION BY site_name, site_id, season ORDER BY year)
QUALIFY row_number() OVER (PARTITION BY site_name, site_id, season, year) = 1
