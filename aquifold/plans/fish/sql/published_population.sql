SELECT p.*, libelle AS species_name, espece
FROM (SELECT * REPLACE (IF(species_code = 'VAN', 'VAR', species_code) AS species_code) FROM {{fish_population}}) p
LEFT JOIN code_lists ON liste = 'espece' AND code = species_code
WHERE station_code IS NOT NULL
