WITH metrics AS (
    SELECT ope_id, year, station_code, ipr AS score,
           IF(band.libelle = 'Excellent', 'Très bon', band.libelle) AS score_class,
           unnest(['ner', 'nel', 'nte', 'dit', 'dio', 'dii', 'dti']) AS metric,
           unnest([ner, nel, nte, dit, dio, dii, dti]) AS metric_value
    FROM {{regional_operations}}
    JOIN (SELECT unnest(classes) AS band FROM code_lists WHERE liste = 'indice_poisson' AND code = 'ipr')
      ON band.altitude_max IS NULL AND band.borne_inf < ipr AND ipr <= band.borne_sup
)
SELECT *, CASE WHEN metric_value > 1000000 / 7 THEN NULL WHEN metric_value > 36 / 7 THEN 'Très mauvais'
               WHEN metric_value > 25 / 7 THEN 'Mauvais' WHEN metric_value > 16 / 7 THEN 'Médiocre'
               WHEN metric_value > 5 / 7 THEN 'Bon' WHEN metric_value > -99 / 7 THEN 'Très bon' END AS metric_class
FROM metrics
