SELECT table_name, period, territory_type, count(*) AS row_count, count(DISTINCT station_code) AS stations,
       count(DISTINCT territory_code) AS territories, sum(value) AS value_sum
FROM (
    SELECT 'atlas' AS table_name, year::VARCHAR AS period, territory_type, territory_code, station_code,
           head_count::DOUBLE AS value
    FROM {{fish_atlas_publish}}
    UNION ALL
    SELECT 'community', year::VARCHAR, territory_type, territory_code, station_code, metric_value
    FROM {{fish_community_publish}}
    UNION ALL SELECT 'series', year::VARCHAR, territory_type, territory_code, station_code, value FROM {{fish_index_series}}
    UNION ALL SELECT 'biennial', period, territory_type, territory_code, station_code, result FROM {{fish_index_biennial}}
)
GROUP BY ALL
