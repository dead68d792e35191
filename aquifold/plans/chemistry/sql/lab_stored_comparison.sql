SELECT date_prelevement, cd_prelevement, cd_site, cd_parametre, resultat, lq_analyse,
       count(*) FILTER (date_livraison < DATE '2022-01-01') AS stored_copies, least(count(resultat), 1) AS fresh_copies
FROM lab_analyses
GROUP BY ALL
HAVING stored_copies <> fresh_copies
