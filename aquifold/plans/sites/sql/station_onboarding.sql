WITH rivers AS (SELECT code, 2154 AS epsg, coord_x AS given_x, coord_y AS given_y FROM {{river_site_registration}}),
sites AS (
    SELECT code, 2154 AS epsg, coord_x AS given_x, coord_y AS given_y, 'known' AS status FROM monitoring_sites
    UNION ALL SELECT *, 'added' FROM rivers
    UNION ALL SELECT code, 4326, longitude, latitude, 'added'
              FROM {{groundwater_site_registration}} ANTI JOIN rivers USING (code)
),
placed AS (
    SELECT s.code, status, count(feature_id) AS shapes
    FROM sites s LEFT JOIN {{points_in_shapes}} USING (epsg, given_x, given_y)
    GROUP BY ALL
),
stations AS (
    SELECT 'biology' AS result_table, station_code, count(*) AS results FROM {{bio_results_located}} GROUP BY ALL
    UNION ALL SELECT 'nitrates', code_bss, count(*) FROM {{nitrate_analyses_load}} GROUP BY ALL
)
SELECT result_table, station_code, coalesce(status, 'unknown') AS status, results,
       IF(code IS NULL, 0, results) AS linked_results, coalesce(shapes, 0) AS shapes
FROM stations LEFT JOIN placed ON code = station_code
