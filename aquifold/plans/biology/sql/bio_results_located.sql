WITH places AS (
    SELECT given_x AS coordonnee_x, given_y AS coordonnee_y,
           string_agg(code, ',' ORDER BY code) FILTER (couche = 'SAGE') AS area_codes,
           min(code) FILTER (couche = 'HER2') AS ecoregion_code
    FROM {{points_in_shapes}} WHERE epsg = 2154 GROUP BY ALL
),
results AS (
    SELECT DISTINCT *, CASE unite_indice WHEN 'Unité inconnue' THEN '0' WHEN 'n' THEN '214'
                                         WHEN '‰ vs SMOW' THEN '32' ELSE unite_indice END AS unit_code
    FROM bio_results
)
SELECT code_station_hydrobio AS station_code, site_id,
       try_strptime(date_prelevement[:10], '%Y-%m-%d')::DATE AS sample_date,
       code_indice AS index_code, p.ref_id AS parameter_id, p.libelle AS parameter_label,
       nullif(resultat_indice, 999) AS result, unit_code, u.ref_id AS unit_id, u.symbole AS unit,
       code_support AS support_code, libelle_support AS support_label, code_qualification AS qualification_code,
       area_codes, ecoregion_code
FROM results
JOIN places USING (coordonnee_x, coordonnee_y)
LEFT JOIN monitoring_sites s ON s.code = code_station_hydrobio
LEFT JOIN code_lists p ON p.liste = 'parametre' AND p.code = code_indice
LEFT JOIN code_lists u ON u.liste = 'unite' AND u.code = unit_code
WHERE area_codes IS NOT NULL
