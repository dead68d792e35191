SELECT * FROM (
    SELECT r ->> 'code_station_hydrobio' AS code, r ->> 'libelle_station_hydrobio' AS label,
           json_extract_string(r, '$.codes_reseaux[*]') AS networks, 2154 AS epsg,
           (r ->> 'coordonnee_x')::DOUBLE AS given_x, (r ->> 'coordonnee_y')::DOUBLE AS given_y
    FROM {{api_records}} WHERE endpoint = 'hydrobio/stations'
) JOIN {{points_in_planning_areas}} USING (epsg, given_x, given_y)
