WITH sandy AS (
    SELECT site_name, parts[3]::INT AS year, replace(parts[2], 'inv', '')::INT AS surveys,
           nullif(max(hectares) FILTER (parts[1] = 'cumul'), -999) AS total_ha
    FROM {{algae_cells}}
    WHERE feuille = 'sableux' AND parts[1] <> 'sf'
    GROUP BY row_no, site_name, year, surveys
),
facts AS (
    SELECT *, CASE surveys WHEN 3 THEN 'mai septembre' WHEN 4 THEN 'mai octobre' END AS season,
           total_ha / surveys AS mean_ha
    FROM sandy
    UNION ALL BY NAME
    SELECT site_name, parts[3]::INT AS year, 3 AS surveys, 'mai septembre' AS season, hectares AS max_ha
    FROM {{algae_cells}}
    WHERE feuille = 'vasieres' AND parts[1:2] = ['max', '3inv']
    UNION ALL BY NAME
    SELECT site_name, year, season, count(*)::INT AS surveys,
           sum(area_ha) AS total_ha, max(area_ha) AS max_ha, avg(area_ha) AS mean_ha
    FROM {{algae_months}}
    JOIN (VALUES ('avril octobre', 1, 12), ('avril mai', 4, 5), ('août septembre', 8, 9)) s(season, opens, closes)
      ON month BETWEEN opens AND closes
    GROUP BY ALL
)
SELECT site_name, site_id, year, year * 10000 + 131 AS date_id, season, surveys, total_ha, max_ha, mean_ha
FROM facts LEFT JOIN (FROM monitoring_sites WHERE typesite = 3) ON libelle = site_name
