SELECT pop_id, typ_code_epsg AS source_epsg,
       CASE WHEN pop_coordonnees_x + pop_coordonnees_y IS NULL THEN 'no_position'
            WHEN epsg IS NULL THEN 'unsupported' ELSE 'ok' END AS status,
       x, y, longitude, latitude
FROM (SELECT DISTINCT pop_id, typ_code_epsg, pop_coordonnees_x, pop_coordonnees_y FROM fish_operations)
LEFT JOIN {{positions}} ON epsg = typ_code_epsg AND given_x = pop_coordonnees_x AND given_y = pop_coordonnees_y
