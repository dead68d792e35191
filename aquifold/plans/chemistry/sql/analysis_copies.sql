-- For each complete analysis: its first line, and its first line among those delivered before 2021.
SELECT year(date_prelevement) AS year, min(ligne_id) AS first_line,
       min(ligne_id) FILTER (date_livraison < DATE '2021-01-01') AS first_early_line
FROM lab_analyses
WHERE resultat IS NOT NULL AND date_prelevement IS NOT NULL
GROUP BY date_prelevement, cd_prelevement, resultat, rq_analyse, cd_parametre, cd_rdd, cd_site, cd_support,
         cd_fraction, cd_unite
