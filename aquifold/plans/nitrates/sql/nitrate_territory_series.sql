WITH stations AS (
    SELECT code_bss, year(sampled_at) AS year, round(avg(result), 6) AS mean
    FROM (SELECT DISTINCT code_bss, sampled_at, result FROM {{regional_nitrates}})
    GROUP BY ALL
),
stacked AS (
    SELECT code_bss, year::VARCHAR AS period,
           unnest(['Concentration minimale', 'Concentration maximale', 'Concentration moyenne',
                   'Nombre de prélèvements', 'Nombre de prélèvements > 50mg/l']) AS series,
           unnest([min_result, max_result, mean_result, samples, samples_over_50]) AS result
    FROM {{nitrate_site_indicators}}
    UNION ALL
    SELECT code_bss, year::VARCHAR, unnest(['Stations suivies', 'Stations évaluées (DCE)', 'Station en bon état (DCE)']),
           unnest([1, IF(mean IS NULL, 0, 1), IF(mean < 50, 1, 0)])
    FROM stations
    UNION ALL
    SELECT code_bss, day::VARCHAR, 'Concentration', concentration FROM {{nitrate_daily_concentration}}
)
SELECT code_bss AS station_code, libelle AS site_label, longitude_wgs84 AS longitude, latitude_wgs84 AS latitude,
       territory_type, territory_code, territory_label, period, series,
       IF(starts_with(series, 'Concentration'), 'mg/l', NULL) AS unit, result
FROM stacked
LEFT JOIN monitoring_sites s ON s.code = code_bss
LEFT JOIN {{linked_territories}} t ON t.code = code_bss
