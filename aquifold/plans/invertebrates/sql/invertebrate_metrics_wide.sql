WITH cells AS (
    SELECT site_code, sample_date, parameter_code, count(DISTINCT result) AS versions, max(result) AS result
    FROM {{index_records}}
    WHERE sample_date IS NOT NULL AND parameter_code IN ('7613', '8050', '8054', '8055', '8056', '8057', '8058')
    GROUP BY ALL
),
samples AS (
    SELECT site_code, sample_date, map_from_entries(list((parameter_code, IF(versions = 1, result, NULL)))) AS m,
           max(versions) > 1 AS conflicting
    FROM cells GROUP BY ALL
)
SELECT site_code, sample_date, year(sample_date)::INT AS year, strftime(sample_date, '%Y/12/31') AS year_end,
       libelle AS site_label, longitude_wgs84 AS longitude, latitude_wgs84 AS latitude,
       m['7613'] AS m7613, m['8050'] AS m8050, m['8054'] AS m8054, m['8055'] AS m8055, m['8056'] AS m8056,
       m['8057'] AS m8057, m['8058'] AS m8058, conflicting
FROM samples JOIN monitoring_sites ON code = site_code
WHERE libelle IS NOT NULL AND longitude_wgs84 IS NOT NULL
