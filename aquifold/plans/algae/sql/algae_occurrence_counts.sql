SELECT DISTINCT nature_site AS site_type, occ_2002_2020 AS occurrences,
       count(*) OVER (PARTITION BY nature_site, occ_2002_2020) AS sites,
       count(*) OVER (PARTITION BY nature_site) AS sites_of_type
FROM algae_sheets
WHERE feuille = 'liste_sites' AND nom_site IS NOT NULL
