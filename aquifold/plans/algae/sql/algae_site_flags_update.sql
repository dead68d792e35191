WITH named AS (FROM algae_sheets WHERE nom_site IS NOT NULL),
matched AS (
    SELECT *, typesite = 3 AND EXISTS (FROM named n WHERE feuille = 'liste_sites' AND n.num_geo = s.num_geo) AS updated,
           (SELECT list(sites_plav) FROM named n WHERE feuille = 'suivis_renf' AND n.num_geo = s.num_geo) AS answers
    FROM monitoring_sites s
)
SELECT site_id, code, IF(updated, answers IS NOT NULL, suivi_renforce) AS suivi_renforce,
       CASE WHEN NOT updated THEN site_plav WHEN list_contains(answers, 'oui') THEN true
            WHEN list_contains(answers, 'non') THEN false END AS site_plav,
       updated
FROM matched
