SELECT year(date_prelevement)::INT AS year, count(*) AS row_count, min(ligne_id) AS first_line,
       max(ligne_id) AS last_line, max(date_livraison) AS last_delivery, sum(resultat) AS result_sum
FROM lab_analyses
WHERE ligne_id IN (SELECT IF(c.year = 2020, c.first_line, c.first_early_line) FROM {{analysis_copies}} c)
GROUP BY ALL
