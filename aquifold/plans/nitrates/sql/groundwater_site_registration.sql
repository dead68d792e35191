WITH stations AS (
    SELECT r ->> 'code_bss' AS code, 4326 AS epsg,
           'Piézomètre de ' || (r ->> 'libelle_pe') || ' (' || (r ->> 'nom_commune') || ' - '
               || (r ->> 'num_departement') || ')' AS label,
           (r ->> 'longitude')::DOUBLE AS given_x, (r ->> 'latitude')::DOUBLE AS given_y
    FROM {{api_records}} WHERE endpoint = 'qualite_nappes/stations'
),
added AS (
    SELECT * FROM stations JOIN {{points_in_planning_areas}} USING (epsg, given_x, given_y)
    WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM monitoring_sites)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY label, given_x, given_y) = 1
)
SELECT code, (SELECT max(site_id) FROM monitoring_sites) + row_number() OVER (ORDER BY code) AS site_id, label,
       4 AS typesite, x AS coord_x, y AS coord_y, 2154 AS projection, longitude, latitude
FROM added JOIN {{positions}} USING (epsg, given_x, given_y)
