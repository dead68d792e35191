WITH classes AS (FROM {{fish_index_classes}} WHERE station_code IS NOT NULL),
series AS (
    SELECT station_code, year, 'IPR' AS series_type, 'Note IPR' AS series, printf('%.15g', score) AS result,
           score AS value
    FROM classes
    UNION SELECT station_code, year, 'IPR', 'ClasseIPR', score_class, NULL FROM classes
    UNION SELECT station_code, year, 'Metriques', 'valeur_' || metric, printf('%.15g', metric_value), metric_value
          FROM classes
    UNION SELECT station_code, year, 'Metriques', 'classe_' || metric, metric_class, NULL FROM classes
)
SELECT series.*, territory_type, territory_code, territory_label
FROM series LEFT JOIN {{linked_territories}} ON code = station_code
