WITH lines AS (
    SELECT *,
           ligne_id = min(ligne_id) OVER copies AS is_fresh,
           ligne_id IN (min(ligne_id) FILTER (year(date_livraison) < 2021) OVER copies,
                        min(ligne_id) FILTER (year(date_livraison) = 2021) OVER copies) AS is_stored
    FROM lab_analyses
    WHERE resultat IS NOT NULL AND date_prelevement IS NOT NULL
    WINDOW copies AS (PARTITION BY date_prelevement, cd_prelevement, resultat, rq_analyse, cd_parametre, cd_rdd,
                                   cd_site, cd_support, cd_fraction, cd_unite)
),
compared AS (
    SELECT date_prelevement, cd_site, count(*) FILTER (is_stored) AS stored, count(*) FILTER (is_fresh) AS fresh
    FROM lines
    WHERE is_stored OR is_fresh
    GROUP BY date_prelevement, coalesce(cd_prelevement, strftime(date_prelevement, '%Y%mm%dd') || cd_site), resultat,
             rq_analyse, coalesce(lq_analyse, IF(rq_analyse IS NULL, NULL, IF(rq_analyse = 1, 0, resultat))),
             cd_parametre, nom_parametre, coalesce(cd_rdd, '0000000000'), nom_reseau, cd_site, lb_station,
             cd_support, lb_support, cd_milieu, cd_fraction, cd_unite
)
SELECT year(date_prelevement)::INT AS year, cd_site AS site_code,
       sum(stored)::BIGINT AS stored_rows, sum(fresh)::BIGINT AS fresh_rows,
       sum(greatest(stored - fresh, 0))::BIGINT AS only_stored, sum(greatest(fresh - stored, 0))::BIGINT AS only_fresh,
       bool_and(stored = fresh) AS reconciled
FROM compared
GROUP BY ALL
