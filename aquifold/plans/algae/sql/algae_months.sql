SELECT site_name, parts[2]::INT AS year, parts[3]::INT AS month, hectares AS area_ha
FROM {{algae_cells}}
WHERE feuille = 'suivis_renf' AND parts[1] = 'sf'
