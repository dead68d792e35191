WITH added AS (
    SELECT * FROM {{regional_river_stations}}
    WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM monitoring_sites)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY label, given_x, given_y) = 1
)
SELECT code, (SELECT max(site_id) FROM monitoring_sites) + row_number() OVER (ORDER BY code) AS site_id, label,
       1 AS typesite, x AS coord_x, y AS coord_y, 2154 AS projection, longitude, latitude
FROM added JOIN {{positions}} USING (epsg, given_x, given_y)
