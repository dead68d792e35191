WITH numbers AS (FROM {{fish_index_series}} WHERE series = 'Note IPR' OR starts_with(series, 'valeur_'))
SELECT a.station_code, a.series, a.territory_type, a.territory_code, (a.year - 1) || '-' || a.year AS period,
       (a.value + b.value) / 2 AS result
FROM numbers a
LEFT JOIN numbers b ON b.year = a.year - 1 AND a.station_code = b.station_code AND a.series = b.series
    AND a.territory_type IS NOT DISTINCT FROM b.territory_type
    AND a.territory_code IS NOT DISTINCT FROM b.territory_code
WHERE a.year IN (SELECT unnest(generate_series(max(year), min(year), -2)) FROM numbers)
