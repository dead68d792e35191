WITH annual AS (
    SELECT a.*, libelle || ' - ' || index_code AS index_name
    FROM {{bio_annual_status}} a LEFT JOIN code_lists ON liste = 'parametre' AND code = index_code
),
named AS (
    SELECT station_code, year, 'Classe - ' || support_label AS series, unit, worst_class::DOUBLE AS value FROM annual
    UNION ALL SELECT station_code, year, 'Indice - ' || index_name, unit, mean_result FROM annual
    UNION ALL SELECT station_code, year, 'Qualification - ' || index_name, unit, qualification FROM annual
    UNION ALL SELECT station_code, year, 'Classe - Qualité biologique Globale', 'X', overall_class FROM annual
)
SELECT station_code, year, series, unit, IF(count(value) = count(*), max(value), NULL) AS result
FROM named
WHERE series IS NOT NULL
GROUP BY ALL
